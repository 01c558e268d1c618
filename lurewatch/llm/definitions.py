"""DuckDB SQL reference implementations of some corpus jobs, over views named after their input tables."""

from importlib.resources import files


def definition(job: str) -> str:
    return (files("lurewatch.llm") / "sql" / f"{job}.sql").read_text("utf-8")

from lurewatch.cli import main
from lurewatch.llm import jobs

main(modules=[jobs])

"""SentencePiece text normalisation: apply replacement rules, remove extra spaces and add the dummy prefix."""

import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lurewatch.llm.piece_model import SPACE_MARK, PieceModel

# Bit masks for a unit of the double-array trie that stores a model's normalisation rules.
_LABEL = 0x800000FF
_HAS_LEAF = 0x100
_IS_FAR = 0x200
_VALUE = 0x7FFFFFFF


def read_rules(charsmap: bytes) -> dict[str, str]:
    """Parse ``charsmap`` (trie size, trie, null-terminated replacements) into a source-to-replacement mapping."""
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4)
    targets = charsmap[4 + trie_size :]
    labels = np.arange(1, 256)

    @cache
    def collect_suffixes(node: int) -> list[tuple[bytes, str]]:
        entries = []
        for label in labels[units[node ^ labels] & _LABEL == labels].tolist():
            unit = units.item(node ^ label)
            child = node ^ label ^ (unit >> 10) * (256 if unit & _IS_FAR else 1)
            if unit & _HAS_LEAF:
                start = units.item(child) & _VALUE
                entries.append(
                    (bytes([label]), targets[start : targets.index(0, start)].decode())
                )
            entries += [
                (bytes([label]) + suffix, target)
                for suffix, target in collect_suffixes(child)
            ]
        return entries

    return {
        source.decode(): target
        for source, target in collect_suffixes(units.item(0) >> 10)
    }


def _superset_char_class(characters: Iterable[str]) -> str:
    """Build a regex class of ``characters`` plus the non-BMP range, as ``re`` tests listed non-BMP ones one by one."""
    bmp_chars = "".join(
        sorted(character for character in set(characters) if ord(character) < 2**16)
    )
    return f"[{re.escape(bmp_chars)}\U00010000-\U0010ffff]"


class Normaliser:
    def __init__(self, model: PieceModel):
        self._prefix = " " if model.dummy_prefix else ""
        self._trims_spaces = model.trims_spaces
        self._rules = read_rules(model.rules) if model.rules else {}
        self._longest = max(map(len, self._rules), default=0)
        # A match cannot extend into a character that only ever starts a rule, so text outside these runs is unchanged.
        continuation_class = _superset_char_class(
            character for source in self._rules for character in source[1:]
        )
        single_char_class = _superset_char_class(
            source for source in self._rules if len(source) == 1
        )
        self._runs = re.compile(
            f".{continuation_class}+|{single_char_class}", re.DOTALL
        )

    def _rewritten(self, match: re.Match) -> str:
        """Apply the rules to the matched run from left to right, using longest-prefix matching."""
        run, start, parts = match[0], 0, []
        while start < len(run):
            prefixes = (
                run[start:end]
                for end in range(min(start + self._longest, len(run)), start, -1)
            )
            source = next(
                (prefix for prefix in prefixes if prefix in self._rules), run[start]
            )
            parts.append(self._rules.get(source, source))
            start += len(source)
        return "".join(parts)

    def normalised(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to match the vocabulary, with spaces in place of ``SPACE_MARK``. Nulls become empty."""
        raw_texts = texts = texts.fill_null("")
        if self._rules:
            texts = pa.array(
                [self._runs.sub(self._rewritten, text) for text in texts.to_pylist()],
                texts.type,
            )
        if self._trims_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, self._prefix
        )
        return (
            pc.ascii_rtrim(texts, " ")
            if self._trims_spaces
            else pc.if_else(pc.equal(raw_texts, ""), raw_texts, texts)
        )

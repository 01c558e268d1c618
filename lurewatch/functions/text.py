"""Text expressions that count Unicode code points, not bytes or UTF-16 units."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, lit
from pyspark.sql.types import DoubleType

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_CODE_POINT_BITS = 21


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return true if the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


@arrow_udf(DoubleType())
def entropy(texts: pa.Array) -> pa.Array:
    """Compute the character-level Shannon entropy of each string in bits; 0 for null and empty strings.

    Spark has no character histogram, and its interpreted higher-order functions take four times as long as
    sorting all (row, character) pairs of a batch once.
    """
    strings = texts.fill_null("").to_pylist()
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    row_prefixes = np.repeat(np.arange(len(strings)) << _CODE_POINT_BITS, lengths)
    pairs, counts = np.unique(row_prefixes | code_points, return_counts=True)
    row_indices = pairs >> _CODE_POINT_BITS
    probabilities = counts / lengths[row_indices]
    return pa.array(
        np.bincount(row_indices, -probabilities * np.log2(probabilities), len(strings)),
        pa.float64(),
    )

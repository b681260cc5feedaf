"""Decoding windows-1251 bytes inside the JVM.

Spark's own ``decode`` accepts only a short list of charsets unless a legacy
setting is on, and windows-1251 is not among them. ISO-8859-1 is, and it maps
every byte to the code point of the same number. Decoding as ISO-8859-1 and
then translating the upper 128 code points to their windows-1251 characters
gives the windows-1251 text in one codegen'd expression, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"

# Upper half of the code page (bytes 0x80-0xFF) as ISO-8859-1 code points, and the
# windows-1251 characters for the same bytes, taken from Python's codec. The one byte
# without a character there, 0x98, becomes U+FFFD.
_UPPER_BYTES = bytes(range(0x80, 0x100))
_LATIN1_UPPER = _UPPER_BYTES.decode("latin-1")
_CP1251_UPPER = _UPPER_BYTES.decode("cp1251", errors="replace")


def decode_cp1251(raw: Column | str) -> Column:
    """windows-1251 bytes to text; each byte gives one character, 0x98 gives U+FFFD.

    Control bytes such as 0x01 are kept and nothing is trimmed. A null stays null.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.translate(F.decode(raw, "ISO-8859-1"), _LATIN1_UPPER, _CP1251_UPPER)


def has_unmapped_byte(line: Column | str) -> Column:
    """True when a decoded line holds the replacement for a byte without a character."""
    line = F.col(line) if isinstance(line, str) else line
    return F.instr(line, REPLACEMENT_CHAR) > 0


def encode_cp1251(text: Column | str) -> Column:
    """Text to windows-1251 bytes; what has no byte there does not decode to itself again."""
    text = F.col(text) if isinstance(text, str) else text
    # Code points that the translation gives a byte of their own must not take that of others.
    taken = "".join(c for c in _LATIN1_UPPER if c not in _CP1251_UPPER)
    return F.encode(F.translate(text, _CP1251_UPPER + taken, _LATIN1_UPPER + "?" * len(taken)), "ISO-8859-1")

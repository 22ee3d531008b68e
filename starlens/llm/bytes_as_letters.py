"""How byte-level vocabularies write bytes, and which text can be cut into their pieces without the tokenizer."""

from __future__ import annotations

#: From this character on, which ones are letters depends on the version of Unicode, so the tokenizer itself must cut such text.
AFTER_LATIN = "\u0250"
#: The letter that stands for a space.
SPACE = "\u0120"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: its own if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}

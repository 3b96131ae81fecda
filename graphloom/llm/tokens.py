"""Terms of a text, cut from its UTF-8 bytes."""

from __future__ import annotations


def term_bytes(digits: bool = True) -> bytes:
    """A translation table that lower-cases A-Z and blanks every ASCII character outside terms.

    Letters, all characters beyond ASCII and, if wanted, digits make up terms.
    """
    kept = bytes(range(0x30, 0x3A)) if digits else b""
    return bytes(
        code + 32 if 0x41 <= code <= 0x5A else code if code >= 0x80 or 0x61 <= code <= 0x7A or code in kept else 0x20
        for code in range(256)
    )


def terms(text: str | None, table: bytes) -> list[bytes]:
    """The terms of a text in order, repeats included; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(table).split()

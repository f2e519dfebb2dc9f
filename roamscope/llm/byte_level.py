"""What byte-level BPE vocabularies have in common: reading their files and
splitting a text into the pieces that are encoded one by one."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

# Unicode white space, as \s of the split pattern means it.
SPACE = "\t-\r \x85\xa0  -     　"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read where the job is started; the folder
    defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks in a .tiktoken file (base64 token, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def read_merges(content: bytes) -> tuple[frozenset[bytes], dict[tuple[bytes, bytes], int], list[str]]:
    """Tokens, merges by rank and special strings of a byte-level .json file.

    Such files write each byte as a character: printable ones as themselves,
    the others from U+0100 on, in their order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    plain = lambda token: bytes(as_byte[c] for c in token)
    parsed = json.loads(content)
    special = [t["content"] for t in parsed["added_tokens"]]
    tokens = frozenset(plain(t) for t in parsed["model"]["vocab"] if t not in special)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
    return tokens, {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(pairs)}, special


def _ranges(characters: str) -> str:
    """A regular expression's character set for sorted characters."""
    spans: list[list[int]] = []
    for code in map(ord, characters):
        if spans and spans[-1][1] == code - 1:
            spans[-1][1] = code
        else:
            spans.append([code, code])
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in spans)


@lru_cache(maxsize=1)
def _patterns() -> tuple[re.Pattern, re.Pattern]:
    """The split pattern for texts within the basic plane, and for all.

    The standard library's expressions are the faster ones but know no
    letter and number classes, so the sets are asked from the tokenizer
    library, whose Unicode version decides.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}

    def members(pattern: str) -> str:
        library = tiktoken.Encoding("set", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        return bytes(library.encode_ordinary(every)).decode()

    letters, numbers = members(r"\p{L}+"), members(r"\p{N}+")
    patterns = []
    for top in ("￿", "\U0010ffff"):
        letter, number = (_ranges("".join(c for c in kind if c <= top)) for kind in (letters, numbers))
        patterns.append(
            re.compile(
                f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+"
                f"| ?[^{SPACE}{letter}{number}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
            )
        )
    return patterns[0], patterns[1]


def split(text: str) -> list[str]:
    """The pieces of a text: contractions, words, numbers, symbols, spaces."""
    basic, full = _patterns()
    within = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
    return (basic if within else full).findall(text)

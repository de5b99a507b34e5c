"""Encoding of short chunks of text by byte-level BPE tokenizers."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

# A run of Latin letters, perhaps after a blank, and the ASCII signs that follow it: the split
# patterns of these tokenizers take just these two parts apart.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")


def _letters_of_bytes() -> dict[int, str]:
    """The letter for every byte: printable ones stand for themselves, the rest from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _letters_of_bytes()


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str, lower: bool = False) -> Callable[[list[str]], list[list[int]]]:
    """Encodes chunks as the tokenizer does, with a short way for the plain ones.

    Runs of Latin letters and the signs after them go straight to the tokenizer's merges, in lower
    case and without a blank if ``lower`` says that the tokenizer works so. Of a tokenizer that keeps
    line ends, so do such runs on both sides of one. All other chunks take its whole way. A worker
    process keeps the encoder for its next tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merges = tokenizer.model
    ids_of_signs: dict[str, list[int]] = {"": []}

    def run_ids(run: str) -> list[int]:
        # ASCII letters and signs stand for themselves.
        letters = run.replace(" ", BYTE_LETTERS[32]) if run.isascii() else run.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in merges.tokenize(letters)]

    line_end = [] if lower else [t.id for t in merges.tokenize(BYTE_LETTERS[10])]

    def plain_ids(chunk: str) -> list[int] | None:
        plain = PLAIN.fullmatch(chunk)
        if not plain:
            return None
        run, signs = plain.groups()
        if signs not in ids_of_signs:
            if len(ids_of_signs) > 10_000:
                ids_of_signs.clear()
                ids_of_signs[""] = []
            ids_of_signs[signs] = run_ids(signs)
        return run_ids(run) + ids_of_signs[signs]

    def encode(chunks: list[str]) -> list[list[int]]:
        found: list = []
        for chunk in chunks:
            ids = plain_ids(chunk.lower().lstrip(" ") if lower else chunk)
            if ids is None and not lower and chunk.count("\n") == 1:
                before, after = map(plain_ids, chunk.split("\n"))
                ids = before + line_end + after if before and after else None
            found.append(tokenizer.encode(chunk, add_special_tokens=False).ids if ids is None else ids)
        return found

    return encode

"""Byte-pair vocabularies read from a tokenizer file.

The file (the ``tokenizers`` JSON format) lists tokens and merge rules.  Text
bytes are written there as printable characters; here every token is a string
of one Latin-1 character per byte.
"""

from __future__ import annotations

import json
from functools import lru_cache


def printable_bytes() -> dict[str, str]:
    """The file's character for each byte -> the byte as a Latin-1 character.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and the pair-compatibility table of one tokenizer file.

    ``symbols[id]`` is the token as a tuple of base symbols (a byte, or a byte
    with the word-end mark), ``merge[(left, right)]`` the rank of that rule.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids: dict[str, int] = model["vocab"]
        plain = printable_bytes()
        self.size = 1 + max(*self.ids.values(), *self.special.values())
        self.text = [""] * self.size
        self.ends_word = [False] * self.size
        for token, number in self.ids.items():
            if self.word_end and token.endswith(self.word_end):
                token, self.ends_word[number] = token[:-len(self.word_end)], True
            self.text[number] = "".join(plain.get(c, c) for c in token)
        self.merge: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            whole = self.ids[left + right]
            self.merge[pair] = rank
            self.parts.setdefault(whole, (*pair, rank))
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stood at one end of ``token`` while it was merged,
        each with the rank of the rule that used it up."""
        pieces, used = [], len(self.merge)
        while True:
            pieces.append((token, used))
            if token not in self.parts:
                return pieces
            used, token = self.parts[token][2], self.parts[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side.

        They would fuse if a rule joined two pieces at their border before
        either piece was used up inside its own token.  Of equal rules the
        leftmost applies first.
        """
        pair = left, right
        known = self.known_pairs.get(pair)
        if known is None:
            known = self.known_pairs[pair] = not any(
                (rank := self.merge.get((a, b))) is not None and rank < a_used and rank <= b_used
                for a, a_used in self.edge(left, 1) for b, b_used in self.edge(right, 0))
        return known


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """One copy of each file's tables per Python process."""
    return Vocabulary(path)

"""Splitting text the way byte-level BPE vocabularies expect.

``PATTERN`` cuts a text into pre-tokens that are encoded separately. Being
mostly common words, their encodings can be looked up instead of computed again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import regex

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PRETOKEN = regex.compile(PATTERN)
#: Pre-tokens whose encodings a worker process remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Texts that are split at a time.
_TEXTS = 128


class PretokenEncoder:
    """Encodes texts by pre-token. ``encode`` maps a list of distinct pre-tokens
    to their encodings; the strings of ``added`` tokens are never split."""

    def __init__(self, encode: Callable[[list[str]], Iterable], added: Iterable[str]):
        longest_first = sorted(added, key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self.encode, self.known = encode, {}

    def split(self, text: str) -> list[str]:
        """The pre-tokens and added tokens of a text."""
        if not self.added.search(text):
            return PRETOKEN.findall(text)
        return [token for i, part in enumerate(self.added.split(text))
                for token in ([part] if i % 2 else PRETOKEN.findall(part))]

    def encodings(self, texts: list[str | None]) -> Iterator[Iterator]:
        """For each text the encodings of its pre-tokens; none for a null text."""
        for start in range(0, len(texts), _TEXTS):
            split = [self.split(text or "") for text in texts[start:start + _TEXTS]]
            words = set().union(*split)
            new = list(words.difference(self.known))
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(words)
            self.known.update(zip(new, self.encode(new)))
            for tokens in split:
                yield map(self.known.__getitem__, tokens)

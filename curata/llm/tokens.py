"""Encoding whole texts with a public tokenizer's vocabulary file, a word at a time.

Both kinds of vocabulary here split a text at white space before they merge pieces, so the
ids of a text are those of its words one after another.  Each Python worker keeps the ids
of the words it has met lately, and most of a corpus consists of few words.
"""

from __future__ import annotations

import functools
import re
from array import array

from tokenizers import Tokenizer

#: White space in Unicode's sense, as the tokenizers' patterns mean it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: A word with the one space before it, the white space before that, or what is left of it.
UNITS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: What keeps white space from simply parting two words: two in a row, or a rare kind.
IRREGULAR = ("  ", " \n", "\n ", "\n\n", *"\0\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)))

#: Latin letters, then ASCII punctuation but for apostrophes: the merges within the letters don't depend on the rest.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

#: New words after which a worker forgets those it hasn't met since as many new words before.
#: At about 150 bytes a word, and for two such spans, this bounds its store to 150 MB.
KEPT_WORDS = 500_000


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it prints."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """word -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        self.kept = kept
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.lower = bool(self.model.end_of_word_suffix)
        self.letters = _byte_letters()
        self.earlier: dict[str, bytes] = {}
        self.specials = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)", re.IGNORECASE)
        probe = ("The", " the", " Élan", "größte")
        self.plain = PLAIN if all(self.merged(w) == self.direct(w) for w in probe) else re.compile(r"(?!)")

    def direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def merged(self, word: str) -> bytes:
        """The ids of one run of letters, straight from the tokenizer's merges."""
        word = word.lower().strip() if self.lower else word
        if word.isascii():
            shown = word.replace(" ", chr(self.letters[ord(" ")]))
        else:
            shown = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.split(word)
        if len(word) < 64:
            self[word] = ids
        return ids

    def split(self, word: str) -> bytes:
        """The ids of a word that isn't kept."""
        plain = self.plain.fullmatch(word)
        if not plain:
            return self.direct(word)
        if plain[2]:
            return self[plain[1]] + self[plain[2]]
        if self.lower and (bare := word.strip().lower()) != word:
            return self[bare]
        return self.merged(word)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; a null text has none."""
        if not text:
            return b""
        if self.specials.search(text):
            return self.direct(text)
        if len(self) > self.kept:
            self.earlier = dict(self)
            self.clear()
        if text[-1] in " \n" or any(map(text.__contains__, IRREGULAR)):
            return b"".join(map(self.__getitem__, UNITS.findall(text)))
        if self.lower and "Σ" not in text:  # its lower case depends on what follows, for Python alone
            return b"".join(map(self.__getitem__, text.lower().split()))
        return b"".join(map(self.__getitem__, text.replace("\n", " \n ").replace(" ", "\0 ").replace("\0 \n\0 ", "\0\n\0").split("\0")))


@functools.lru_cache(maxsize=2)
def word_ids(path: str, kept: int = KEPT_WORDS) -> WordIds:
    """One per worker process, whatever the number of its tasks."""
    return WordIds(path, kept)


def small_batches(batches, rows: int = 512):
    """Arrow batches cut to at most ``rows`` rows, which bounds what a worker holds."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)

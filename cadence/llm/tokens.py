"""Token ids of texts exactly as the tokenizers library gives them, at the speed of a look-up.

Both supported kinds of tokenizer (byte-level BPE that keeps the space before
a word, and lower-casing BPE with word ends that drops white space) never join
characters across a space before a word. A text can therefore be cut there and
each word encoded by the library once while it is remembered.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

#: Words remembered per process and generation; two generations are held.
REMEMBERED = 250_000
#: Longer words are encoded each time.
LONGEST_REMEMBERED = 80

#: A word of Latin letters with closing marks: always two units at most, and stable under normalisation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: A space that does not lead a word.
_LOOSE_SPACE = re.compile(r" (?!\S)")
_WORD_SPACE = re.compile(r" (?=\S)")


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    visible Latin-1 characters stand for themselves, the others are numbered on from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


BYTE_LETTERS = _byte_letters()
_SPELLED = {c: "".join(BYTE_LETTERS[b] for b in chr(c).encode()) for c in range(0x20, 0x100)}


class Memo(dict):
    """Results of ``make`` by word. When full, the older half is let go."""

    def __init__(self, make: Callable, known: dict | None = None):
        super().__init__(known or {})
        self.make, self.old = make, {}

    def __missing__(self, word):
        value = self.old.pop(word, None)
        if value is None:
            value = self.make(word)
            if len(word) > LONGEST_REMEMBERED:
                return value
        if len(self) >= REMEMBERED:
            self.old = dict(self)
            self.clear()
        self[word] = value
        return value


def packed(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if out.itemsize != 4:
        raise RuntimeError("this platform has no 4-byte unsigned int")
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class WordEncoder:
    """Ids of single words of one tokenizer, given as the text of its .json file."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        parsed = json.loads(spec)
        self.specials = [t["content"] for t in parsed["added_tokens"]]
        steps = parsed["pre_tokenizer"].get("pretokenizers", [parsed["pre_tokenizer"]])
        if steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"] or any(re.search(r"\s", s) for s in self.specials):
            raise ValueError("only byte-level tokenizers without an added first space are supported")
        #: Lower-cases and drops white space, rather than keeping the space before a word.
        self.lowers = parsed["normalizer"] is not None
        self.marks = Memo(lambda marks: packed(t.id for t in self.model.tokenize(marks)))

    def has_special(self, text: str) -> bool:
        """Whether ``text`` holds the string of a special token, around which white space is cut differently."""
        return any(s in text for s in self.specials)

    def whole(self, text: str) -> bytes:
        return packed(self.library.encode(text, add_special_tokens=False).ids)

    def word(self, word: str, space: str = "") -> bytes:
        """Packed ids of ``space + word``, where ``word`` has no white space but what no space of the text leads."""
        plain = _PLAIN.fullmatch(word) if len(word) <= LONGEST_REMEMBERED else None
        if not plain:
            return self.whole(space + word)
        letters = space + plain[1]
        if self.lowers:
            letters = letters.lower()
        out = packed(t.id for t in self.model.tokenize(letters.translate(_SPELLED)))
        return out + self.marks[plain[2]] if plain[2] else out


@functools.lru_cache(maxsize=4)
def word_encoder(spec: str) -> WordEncoder:
    """The encoder of ``spec``, made once per process."""
    return WordEncoder(spec)


def words_of(text: str) -> list[str]:
    """``text`` cut before each space that leads a word; all but the first part lack that space."""
    return _WORD_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


class TextEncoder:
    """Packed ids of whole texts for a byte-level tokenizer that keeps spaces."""

    def __init__(self, spec: str):
        self.words = word_encoder(spec)
        if self.words.lowers:
            raise ValueError("this tokenizer drops white space")
        self.led = Memo(lambda w: self.words.word(w, " "))
        self.first = Memo(self.words.word)

    def ids(self, text: str) -> bytes:
        if self.words.has_special(text):
            return self.words.whole(text)
        first, *rest = words_of(text)
        return b"".join([self.first[first] if first else b"", *map(self.led.__getitem__, rest)])


@functools.lru_cache(maxsize=4)
def text_encoder(spec: str) -> TextEncoder:
    return TextEncoder(spec)

"""Token ids of whole texts, encoding each distinct word once per worker process."""

from __future__ import annotations

import gc
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
KNOWN_WORDS = 1_000_000
"""Words remembered at a time, about 200 MB."""
SLICE_CHARS = 4_000_000
WORD_CHARS = 1_000_000
"""Texts of about this many characters are held as lists of words at a time."""
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LINES = re.compile(r" ?\S+(?:\n\S+)+")
_MARKS = string.punctuation.replace("'", "")
"""What tokenizers split from the letters before it; an apostrophe may start a unit with letters after it."""


class _Letters(dict[int, str]):
    """What the model sees for each letter within a word, or ``NO_LETTER`` if the word would be split there."""

    NO_LETTER = "\0"

    def __init__(self, split: Callable[[str], list[str]]):
        super().__init__()
        self._split = split
        self.start = split(" a")[0][:-1]
        self[ord(" ")] = " "

    def __missing__(self, code: int) -> str:
        units = self._split(" a" + chr(code))
        self[code] = units[0][len(self.start) + 1 :] if len(units) == 1 else self.NO_LETTER
        return self[code]


class WordCache:
    """Encodes texts with a tokenizer that never joins what stands on both sides of a space.

    A text is cut at single spaces between other characters. The tokenizer sees each distinct piece once, with the
    space before it, and the pieces' ids make up the text's. Special tokens are not added.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._ends: dict[str, bytes] = {}
        self._odd: set[str] = set()
        self._table = _Letters(lambda text: [unit for unit, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)])
        letter, lines = self._whole(["a", "a\na"])
        self._line_end = lines[len(letter) : -len(letter)]

    def _whole(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Ids by the full tokenizer."""
        return (array("I", x.ids).tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _learn_letters(self, words: list[str]) -> None:
        """Remember words of letters that are one unit of the model, and note those that are not as odd."""
        tokenize, start = self._tokenizer.model.tokenize, self._table.start
        # Letters don't change with what stands beyond a space, so all words are looked up in one text.
        text = " ".join([word.lstrip(" ") for word in words])
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        for word, unit in zip(words, text.translate(self._table).split(" ") if words else [], strict=True):
            if _Letters.NO_LETTER in unit:
                self._odd.add(word)
            else:
                unit = unit if word[0] == " " else start + unit
                self._known[word] = array("I", [token.id for token in tokenize(unit)]).tobytes()

    def _learn_rest(self, words: list[str]) -> None:
        self._known.update(zip(words, self._whole([w[1:] if w[0] == " " else " " + w for w in words]), strict=True))

    def _learn(self, words: set[str]) -> None:
        """Remember new words; one that starts with a space follows no space in its text."""
        known, ends, odd = self._known, self._ends, self._odd
        # Single line ends stand between words as well, only with ids of their own.
        lines = {w: w.replace("\n", "\n ").split("\n") for w in words if "\n" in w and _LINES.fullmatch(w)}
        # Taking the memory's keys off the set would go through all of them.
        new = (words - lines.keys()).union([part for parts in lines.values() for part in parts if part not in known])
        letters, ended, rest = set(filter(str.isalpha, new)), [], []
        for word in new - letters:
            stem = word.rstrip(_MARKS)
            if not stem[stem[:1] == " " :].isalpha():
                rest.append(word)
                continue
            if len(stem) < len(word):
                ended.append((word, stem, word[len(stem) :]))
            if stem not in known:
                letters.add(stem)
        self._learn_letters(list(letters - odd))
        if odd:  # what follows them may belong to their last unit
            rest += [word for word, stem, _ in ended if stem in odd] + list(letters & odd)
            ended = [x for x in ended if x[1] not in odd]
        self._learn_rest(rest)
        new_ends = [end for end in {end for _, _, end in ended} if end not in ends]
        ends.update(zip(new_ends, self._whole(new_ends), strict=True))
        known.update((word, known[stem] + ends[end]) for word, stem, end in ended)
        known.update((word, self._line_end.join([known[part] for part in parts])) for word, parts in lines.items())

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers in native order; a None text has none."""
        if len(self._known) > KNOWN_WORDS:
            for memory in (self._known, self._ends, self._odd):
                memory.clear()
        # Nothing here forms a cycle, and looking for cycles among so many words takes long.
        collects = gc.isenabled()
        gc.disable()
        try:
            return [ids for part in slices(texts, WORD_CHARS) for ids in self._encode(texts[part])]
        finally:
            if collects:
                gc.enable()

    def _encode(self, texts: Sequence[str | None]) -> list[bytes]:
        known, out = self._known, []
        open_texts: dict[int, tuple[list[str], list[int]]] = {}  # words of texts with new ones, and where these stand
        new: set[str] = set()

        def look_up(words: list[str]) -> list[bytes | None]:
            if words:
                words[0] = " " + words[0]
            ids = list(map(known.get, words))
            if None in ids:
                open_texts[len(out)] = words, [i for i, x in enumerate(ids) if x is None]
            return ids

        for text in texts:
            words = text.split(" ") if text else []
            out.append(look_up(_CUT.split(text) if "" in words else words))
        for words, places in open_texts.values():
            new.update([words[i] for i in places])
        # A space before other white space may belong to a longer run, which must stay whole.
        wrong = {w for w in new if w[0].isspace() and w[0] != " "}
        if wrong:
            for k, (words, places) in list(open_texts.items()):
                if any(words[i] in wrong for i in places):
                    words = _CUT.split(texts[k])
                    words[0] = " " + words[0]
                    out[k] = list(map(known.get, words))
                    open_texts[k] = words, [i for i, x in enumerate(out[k]) if x is None]
            new = {words[i] for words, places in open_texts.values() for i in places}
        self._learn(new)
        for k, (words, places) in open_texts.items():
            ids = out[k]
            for i in places:
                ids[i] = known[words[i]]
        return [b"".join(ids) for ids in out]


@cache
def word_cache(path: str) -> WordCache:
    """The process's cache for one tokenizer file."""
    return WordCache(path)


def slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Runs of texts of about ``chars`` characters; a longer text is a run by itself."""
    low = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > chars:
            yield slice(low, i)
            low, size = i, 0
        size += len(text or "")
    if low < len(texts):
        yield slice(low, len(texts))

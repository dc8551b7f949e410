"""Token ids of whole texts with the tokenizers library, each distinct word encoded once per task.

Both byte-level vocabularies here part a text at blanks before they merge bytes, so a text's ids are
the ids of its words in order. Natural text repeats its words, so all texts of a batch are parted
at once, each distinct word is looked up or merged, and its ids are copied to all its places.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

#: Words kept in memory, and the longest of them.
CACHED_WORDS, WORD_LENGTH = 600_000, 40
#: Where a text with runs of white space may be parted.
_LONE = re.compile(r"(?<=\S)(?= \S)")
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: Latin letters, then ASCII marks but for the apostrophe: both vocabularies part these, no more.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")
#: Kinds of UTF-8 bytes. A word with a byte of the last kind is parted by the library alone.
_BLANK, _LETTER, _MARK, _DIGIT, _OTHER = range(5)
#: The first byte of Latin letters beyond ASCII, and the second bytes of × and ÷, which aren't letters.
_LATIN, _SIGNS = 0xC3, (0x97, 0xB7)
_BLANKS = b"\t\n\v\f\r "


def _byte_kind(byte: int) -> int:
    if byte in _BLANKS:
        return _BLANK
    if byte == _LATIN:
        return _LETTER
    if byte < 33 or byte > 126 or byte == ord("'"):  # "'s" and the like are one piece
        return _OTHER
    return _LETTER if chr(byte).isalpha() else _DIGIT if chr(byte).isdigit() else _MARK


_KINDS = bytes(map(_byte_kind, range(256)))


def lowered_pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts without blanks, and where those of each text end.

    Pieces are runs of letters, runs of marks and single digits, with A to Z lowered. A word that
    holds anything but Latin letters, digits and ASCII marks stays whole and as it is.
    """
    raw = [b"", *(text.encode() for text in texts), b""]
    joined = b"\n".join(raw)  # so a blank comes first and last
    data, kinds = np.frombuffer(joined, np.uint8), np.frombuffer(bytearray(joined.translate(_KINDS)), np.uint8)
    second = np.flatnonzero(data == _LATIN) + 1
    kinds[second] = np.where(np.isin(data[second], _SIGNS), _OTHER, _LETTER)
    runs = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)) + 1
    kind = kinds[runs]
    held = np.flatnonzero(kind != _BLANK)
    sizes, first = np.diff(runs, append=len(data))[held], kinds[runs[held] - 1] == _BLANK
    runs, kind = runs[held], kind[held]
    word = np.cumsum(first) - 1
    whole = np.zeros(len(word), bool)
    whole[word[kind == _OTHER]] = True
    whole = whole[word]
    pieces = first | ~whole
    offsets = np.append(np.cumsum(sizes) - sizes, sizes.sum())[np.append(pieces, True)]
    letters = joined.lower().translate(None, _BLANKS)
    if whole.any():
        letters = np.where(np.repeat(whole, sizes), np.frombuffer(joined.translate(None, _BLANKS), np.uint8),
                           np.frombuffer(letters, np.uint8))
    found = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return found, np.searchsorted(runs[pieces], np.cumsum([len(text) + 1 for text in raw[:-1]])[1:])


def _byte_letters() -> str:
    """Byte-level vocabularies write each byte as one visible character: itself if it is visible
    in Latin-1, else the next one from U+0100 on."""
    seen, hidden = {*range(33, 127), *range(161, 173), *range(174, 256)}, iter(range(256, 512))
    return "".join(chr(byte if byte in seen else next(hidden)) for byte in range(256))


class WordEncoder:
    """Encodes texts; ``keeps_space`` says whether blanks are part of the ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = special_marks(self.tokenizer)
        self.keeps_space = self._encode([" b"]) != self._encode(["b"])
        self.size = self.tokenizer.get_vocab_size()
        self.code = "H" if self.size <= 1 << 16 else "I"
        self.type = np.dtype(self.code)
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            model = {name: value for name, value in json.load(file)["model"].items()
                     if value is not None and name != "type"}
        #: The vocabulary's merges alone, without the steps that normalise a text. They remember no
        #: words, as ``known`` does that.
        self.merges = Tokenizer(BPE(**model | {"merges": list(map(tuple, model["merges"]))}, cache_capacity=0))
        self.merges.pre_tokenizer = WhitespaceSplit()
        letters = _byte_letters()
        self.letters = letters[:10] + "\n" + letters[11:]  # it parts the words of a batch
        #: Ids that end a word. If the vocabulary has none, a word that no plain word holds follows each.
        suffix = model.get("end_of_word_suffix")
        self.gap = "" if suffix else letters[0]
        self.last = np.zeros(self.size, bool)
        self.last[[id for token, id in model["vocab"].items()
                   if (token.endswith(suffix) if suffix else token == self.gap)]] = True

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: str) -> list[str]:
        """Pieces of a text, with their blanks, that can be encoded one by one."""
        if ("  " in text or "\n\n" in text or " \n" in text or "\n " in text
                or _OTHER_SPACE.search(text)):
            return _LONE.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if "\0" not in text else [text]

    def _parted(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and where those of each text end."""
        if not self.keeps_space:
            return lowered_pieces(texts)
        parted = [self._words(text) for text in texts]
        return pa.array(chain.from_iterable(parted), pa.large_string()), np.cumsum([len(words) for words in parted])

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, all merged in one call."""
        text = "\n".join(words)
        if not self.keeps_space:
            text = text.lower()
        text = text.encode().decode("latin-1").translate(self.letters) + "\n"
        merged, = self.merges.encode_batch_fast([text.replace("\n", f"\n{self.gap}\n")], add_special_tokens=False)
        ids = np.array(merged.ids, self.type)
        ends, width, raw = np.flatnonzero(self.last[ids]), self.type.itemsize, ids.tobytes()
        starts, stops = np.append(0, ends[:-1] + 1), ends + (not self.gap)
        return [raw[a:b] for a, b in zip((starts * width).tolist(), (stops * width).tolist(), strict=True)]

    def _whole(self, words: list[str]) -> list[bytes]:
        return [array(self.code, ids).tobytes() for ids in self._encode(words)]

    def _learn(self, words: set[str]) -> None:
        known, ended, plain, other = self.known, [], set(), set()
        for word in words:
            if word.isascii() and word.isalpha():
                plain.add(word)
            elif match := _PLAIN.fullmatch(word):
                core, end = match.groups()
                if end:
                    ended.append((word, core, end))
                    other.add(end)
                plain.add(core)
            else:
                other.add(word)
        for some, encode in ((plain, self._merge), (other, self._whole)):
            some = sorted(some.difference(known))  # neighbours share their merges, which stay in the CPU's cache
            for start in range(0, len(some), 10_000):
                part = some[start:start + 10_000]
                known.update(zip(part, encode(part), strict=True))
        known.update([(word, known[core] + known[end]) for word, core, end in ended])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them for the text as a whole."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        # A special mark has an id of its own wherever it stands, so the library takes such texts whole.
        marked = [any(mark in text for mark in self.marks) for text in texts]
        pieces, last = self._parted(["" if whole else text for text, whole in zip(texts, marked, strict=True)])
        found = pieces.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.known.get, distinct))
        new = [at for at, ids in enumerate(known) if ids is None]
        self._learn({distinct[at] for at in new})
        for at in new:
            known[at] = self.known[distinct[at]]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.type.itemsize
        starts, places = np.cumsum(sizes) - sizes, found.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[places]))
        shift = np.repeat(starts[places] - ends[:-1], sizes[places])
        ids = np.frombuffer(b"".join(known), self.type)[shift + np.arange(len(shift))]
        out = np.split(ids, ends[last])[:-1]
        for at in np.flatnonzero(marked):
            out[at] = np.array(self._encode([texts[at]])[0], self.type)
        for at in new:
            if len(distinct[at]) > WORD_LENGTH:
                del self.known[distinct[at]]
        return out


def special_marks(tokenizer) -> list[str]:
    """Texts that the tokenizer reads as one special id."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process and vocabulary."""
    return WordEncoder(path)


class RankEncoder:
    """Ids of a byte-level vocabulary whose ids are its merge order, by the tiktoken library.

    It reads the tokenizers library's own file and returns that library's ids, several times as fast.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = special_marks(self.tokenizer)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        byte = {letter: value for value, letter in enumerate(_byte_letters())}
        ranks = {bytes(map(byte.__getitem__, token)): rank
                 for token, rank in described["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                if any(mark in text for mark in self.marks)  # the library's reading of special marks
                else self.encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """One encoder per process and vocabulary."""
    return RankEncoder(path)

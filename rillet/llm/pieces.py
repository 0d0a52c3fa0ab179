"""Exact token ids and token counts at array speed, with the tokenizers library.

A byte-pair tokenizer first splits a text into pieces (words, numbers, runs of
signs or white space) and merges only inside a piece. The split rules are
compiled into a deterministic transducer; each different piece is encoded by
the library once, and its ids are then looked up wherever it occurs. Texts
that hold a special token, a letter that lower-casing changes in length, or a
character newer than Python's tables go to the library whole.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata

import numpy as np

from rillet.llm.text_arrays import PrefixHash, mix
from rillet.llm.transducer import Transducer
from rillet.llm.worker_cache import kept

# Symbols of the split automaton. The three kinds of white space and the two
# of apostrophes already know what follows them.
END, LETTER, NUMBER, SIGN, SPACE_BEFORE, WHITE_BEFORE, WHITE, SHORT, LONG, RARE = range(10)
# What the library may know as a letter or number, though Python does not.
UNASSIGNED = 10
# Its states: after a closed piece, inside a run, after a space that joins what
# follows, and with one or two letters of a contraction still to come.
START, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_WHITE, JOINED, ONE_LEFT, TWO_LEFT = range(8)

# The contractions of the split pattern: 's 't 'm 'd and 're 've 'll.
ONE_LETTER = "stmd"
TWO_LETTERS = ("re", "ve", "ll")
# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The hashes of pieces have known collisions among very long ones, so pieces of
# more characters than this are told apart by a digest.
LONG_PIECE = 128
# A cache of pieces starts again when it holds this many.
MOST_PIECES = 2_000_000
SLOTS = 1 << 22
# Pieces encoded at once: the library's results take far more memory than their ids.
BATCH_PIECES = 4096


def split_automaton(words_only: bool) -> Transducer:
    """Emits 1 where a piece begins.

    ``words_only``: white space separates, and each number character is a
    piece; otherwise one space joins the run after it.
    """
    step, emits = [], []
    for state in range(8):
        to, out = [], []
        for symbol in range(10):
            if state in (ONE_LEFT, TWO_LEFT) and symbol != END:
                then, begins = (START if state == ONE_LEFT else ONE_LEFT), 0
            elif symbol == LETTER:
                then, begins = IN_LETTERS, state not in (IN_LETTERS, JOINED)
            elif symbol == NUMBER and words_only:
                then, begins = START, 1
            elif symbol == NUMBER:
                then, begins = IN_NUMBERS, state not in (IN_NUMBERS, JOINED)
            elif symbol == SIGN or symbol in (SHORT, LONG) and state in (IN_SIGNS, JOINED):
                then, begins = IN_SIGNS, state not in (IN_SIGNS, JOINED)
            elif symbol in (SHORT, LONG):
                then, begins = (ONE_LEFT if symbol == SHORT else TWO_LEFT), 1
            elif symbol == SPACE_BEFORE and not words_only:
                then, begins = JOINED, 1
            elif symbol == WHITE:
                then, begins = IN_WHITE, state != IN_WHITE
            else:  # END, RARE, or white space that stands alone
                then, begins = START, 1
            to.append(then)
            out.append(int(begins))
        step.append(to)
        emits.append(out)
    return Transducer(step, emits)


def character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, SIGN, np.uint8)
    for code in range(0x110000):
        first = unicodedata.category(chr(code))[0]
        if first == "L":
            kinds[code] = LETTER
        elif first == "N":
            kinds[code] = NUMBER
        elif unicodedata.category(chr(code)) == "Cn":
            kinds[code] = UNASSIGNED
    kinds[WHITE_SPACE] = WHITE
    return kinds


class PieceEncoder:
    """Encodes many texts at once, as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    ``definition`` is the text of a tokenizers ``.json`` file whose
    pre-tokenizer is the byte-level pattern or the word pattern above.
    """

    _kinds: np.ndarray | None = None

    @classmethod
    def shared(cls, definition: str) -> PieceEncoder:
        """The encoder that this Python worker keeps."""
        return kept(definition, lambda: cls(definition))

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        split = spec["pre_tokenizer"]
        if split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not spec["normalizer"]:
            self.words_only = False
        elif split["type"] == "Sequence" and split["pretokenizers"][0].get("pattern") == {"Regex": WORD_PATTERN}:
            self.words_only = True
        else:
            raise ValueError("only the byte-level and the word split patterns are supported")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.automaton = split_automaton(self.words_only)
        if PieceEncoder._kinds is None:
            PieceEncoder._kinds = character_kinds()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.entry = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int32)
        self.known = 0
        self.stored = 0

    def symbols(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Split symbols of joined texts; ``ends`` are the places of the marks between them."""
        kinds = self._kinds[codes]
        kinds[ends] = END
        following = np.zeros_like(kinds)
        following[:-1] = kinds[1:]
        white = kinds == WHITE
        if self.words_only:
            folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
            kinds[codes == 0x130] = RARE
        else:
            folded = codes
            before = white & (following != WHITE) & (following != END)
            kinds[before] = np.where(codes[before] == 32, SPACE_BEFORE, WHITE_BEFORE)
        for at in np.flatnonzero(codes == 39):
            after = "".join(map(chr, folded[at + 1 : at + 3]))
            if after[:1] and after[0] in ONE_LETTER:
                kinds[at] = SHORT
            elif after in TWO_LETTERS:
                kinds[at] = LONG
        return kinds

    def add(self, pieces: list[str]) -> np.ndarray:
        """Encode new pieces; returns their entry numbers."""
        found = []
        for at in range(0, len(pieces), BATCH_PIECES):
            batch = self.library.encode_batch_fast(pieces[at : at + BATCH_PIECES], add_special_tokens=False)
            found += [e.ids for e in batch]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        total = int(lengths.sum())
        while self.stored + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.known + len(found) > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        self.ids[self.stored : self.stored + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        new = np.arange(self.known, self.known + len(found))
        self.length[new] = lengths
        self.start[new] = self.stored + np.cumsum(lengths) - lengths
        self.known += len(found)
        self.stored += total
        return new

    def entries(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Entry number of every piece, and how many pieces each text has."""
        if self.known > MOST_PIECES:
            self.forget()
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        symbols = self.symbols(codes, ends)
        begins = np.flatnonzero(self.automaton.run(symbols))
        stops = np.append(begins[1:], len(codes))
        first = symbols[begins]
        filled = first != END
        if self.words_only:
            filled &= first != WHITE
        begins, stops = begins[filled], stops[filled]
        hashes = PrefixHash(codes).of(begins, stops)
        for i in np.flatnonzero(stops - begins > LONG_PIECE):
            piece = codes[begins[i] : stops[i]].tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "little")
        hashes |= np.uint64(1)
        slot = (mix(hashes) >> np.uint64(42)).astype(np.int64)
        entry = self.entry[slot].astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            _, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            chosen = missing[at]
            new = self.add([joined[a:b] for a, b in zip(begins[chosen].tolist(), stops[chosen].tolist())])
            entry[missing] = new[back]
            self.keys[slot[chosen]] = hashes[chosen]
            self.entry[slot[chosen]] = new
        return entry, np.diff(np.searchsorted(begins, ends), prepend=0)

    def prepared(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """Texts ready for splitting, and the rows that the library must encode whole."""
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.special) or self.words_only and "İ" in t}
        wide = [i for i, t in enumerate(texts) if not t.isascii()]
        codes = np.frombuffer("".join(texts[i] for i in wide).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(texts[i]) for i in wide])
        newer = np.flatnonzero(self._kinds[codes] == UNASSIGNED)
        whole |= {wide[at] for at in np.searchsorted(ends, newer, side="right")}
        whole = sorted(whole)
        texts = list(texts)
        for i in whole:
            texts[i] = ""
        if self.words_only:
            texts = [t if t.isascii() or unicodedata.is_normalized("NFC", t) else unicodedata.normalize("NFC", t) for t in texts]
        return texts, whole

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        ready, whole = self.prepared(texts)
        entry, pieces = self.entries(ready)
        lengths = self.length[entry].astype(np.int64)
        stop = np.cumsum(lengths)
        total = int(stop[-1]) if len(stop) else 0
        ids = self.ids[np.repeat(self.start[entry] - (stop - lengths), lengths) + np.arange(total)]
        upto = np.concatenate([[0], stop])[np.cumsum(pieces)]
        counts = np.diff(upto, prepend=0)
        if whole:
            parts = np.split(ids, upto[:-1])
            for i in whole:
                parts[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        ready, whole = self.prepared(texts)
        entry, pieces = self.entries(ready)
        total = np.concatenate([[0], np.cumsum(self.length[entry], dtype=np.int64)])
        counts = np.diff(total[np.cumsum(pieces)], prepend=0)
        for i in whole:
            counts[i] = len(self.library.encode(texts[i], add_special_tokens=False).ids)
        return counts

"""Token ids of whole corpora, from a tokenizer file of the ``tokenizers`` library.

Defined cases: NULL texts count as empty and consist of the end id; rows with a NULL id, repeated
rows and texts of any length are encoded like all others; an empty table gives an empty result;
other columns play no part.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import full_text

# Memory that a Python worker gives to remembered words, and what a word takes besides its text and ids.
REMEMBERED_BYTES = 96 << 20
ENTRY_BYTES = 160

# Text that is split into words at once.
SLICE_BYTES = 4 << 20

# Marks that end words. An apostrophe is not among them, as it can start a token with letters.
MARKS = string.punctuation.replace("'", "")
LETTER_LAST = "[a-zß-öø-ÿ]$"

# Letters below this have one form only, so they need no normalising besides lower case.
PLAIN_LETTERS = "\u0250"


def byte_symbols() -> np.ndarray:
    """The UTF-16 characters by which byte-level models write bytes: printable ones stand for themselves,
    the others are numbered from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    symbols = np.arange(256, dtype="<u2")
    symbols[others] = 256 + np.arange(len(others))
    return symbols


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts word by word and remembers each word's ids.

    For tokenizers that lower-case and never build a token across white space, the ids of a text
    are those of its words in a row. Most words of a corpus are repeats, so looking them up saves
    most of the work. Texts that spell out a special token are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u4")
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        self.symbols = byte_symbols()
        # Whether marks after a letter are always encoded on their own.
        ends = [*MARKS, *(3 * c for c in MARKS), MARKS]
        self.apart = all(self._ids("ab" + end) == self._ids("ab") + self._ids(end) for end in ends)
        # Whether the model alone, without the steps before it, gives the ids of words of letters.
        self.one_id = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        tried = [string.ascii_lowercase, "the", "q", "nation", *(c + "a" for c in map(chr, range(0xDF, 0x250)) if self._plain(c))]
        self.direct = list(map(self._ids, tried)) == self._of_letters([t.encode() for t in tried])

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    @staticmethod
    def _plain(word: str) -> bool:
        return word.isalpha() and word == word.lower() and max(word) < PLAIN_LETTERS

    def _of_letters(self, words: list[bytes]) -> list[bytes]:
        tokenize, one_id = self.tokenizer.model.tokenize, self.one_id
        # Written in the model's symbols all at once; no word holds a line end.
        written = self.symbols[np.frombuffer(b"\n".join(words), np.uint8)].tobytes().decode("utf-16-le").split(
            chr(self.symbols[0x0A]))
        return [b"".join([one_id[token.id] for token in tokenize(word)]) for word in written] if words else []

    def _learn(self, new: list[bytes]) -> None:
        """Ids of many words; most consist of letters, which the model encodes alone."""
        letters = [w for w in new if w.isalpha() or self._plain(w.decode())] if self.direct else []
        self.known.update(zip(letters, self._of_letters(letters)))
        self._encode_words([w for w in new if w not in self.known])

    def _encode_words(self, new: list[bytes]) -> None:
        """Ids of many words at once: encoded as one text, told apart by where tokens start."""
        for i in range(0, len(new), 20_000):
            words = [w.decode() for w in new[i : i + 20_000]]
            encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w) + 1 for w in words])
            at = np.array([start for start, _ in encoding.offsets], np.int64)
            cuts = np.searchsorted(at, starts).tolist()
            ids = np.array(encoding.ids, self.dtype).tobytes()
            size = self.dtype.itemsize
            for word, a, b in zip(new[i : i + 20_000], cuts, cuts[1:]):
                self.known[word] = ids[a * size : b * size]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words; those not seen before are learnt together."""
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        found = [self.known.get(word) if word else word for word in words]
        if new := [word for word, ids in zip(words, found) if ids is None]:
            self._learn(new)
            self.held += len(new) * ENTRY_BYTES + 2 * sum(map(len, new))
            found = [self.known[word] if ids is None else ids for word, ids in zip(words, found)]
        return found

    def _in_two(self, words: pa.Array) -> pa.DictionaryArray:
        """Each word as two parts: what comes before the marks at its end, and these marks. The second
        is empty where a word has none or they may share a token with what is before them."""
        sizes = pc.binary_length(words).to_numpy()
        ends = np.cumsum(sizes, dtype=np.int32)
        stems = pc.ascii_rtrim(words, characters=MARKS)
        apart = pc.match_substring_regex(stems, LETTER_LAST).to_numpy(zero_copy_only=False) & self.apart
        bounds = np.zeros(2 * len(words) + 1, np.int32)
        bounds[2::2] = ends
        bounds[1::2] = ends - np.where(apart, sizes - pc.binary_length(stems).to_numpy(), 0)
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), words.buffers()[2])
        return parts.dictionary_encode()

    def encode_column(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text, followed by ``end``, as little-endian integers of ``dtype``.

        Arrow splits the texts and numbers their distinct words, so only those become Python objects.
        """
        lower = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lower))
        words = split.flatten().dictionary_encode()
        parts = self._in_two(words.dictionary)
        ids = self._ids_of(parts.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        # ``end`` is one more part, put after the last one of every text.
        last = 2 * split.offsets.to_numpy()[1:]
        order = parts.indices.to_numpy().reshape(-1, 2)[words.indices.to_numpy()].ravel()
        joined = pa.array([*ids, end], pa.binary()).take(pa.array(np.insert(order, last, len(ids))))
        bounds = np.frombuffer(joined.buffers()[1], np.int32)[np.append(0, last + np.arange(1, len(texts) + 1))]
        encoded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), joined.buffers()[2]])
        for special in self.special:
            spelt = pc.match_substring(lower, special)
            if spelt.true_count:
                whole = [self._ids(text) + end for text in texts.filter(spelt).to_pylist()]
                encoded = pc.replace_with_mask(encoded, spelt, pa.array(whole, pa.binary()))
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``."""
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()


_loaded: dict[str, WordTokenizer] = {}


def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker, kept between tasks."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, list[str]]]:
    """Consecutive parts of a column with bounded text, each with its first row's number."""
    start, held, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text.as_py())
        held += len(part[-1])
        if held >= max_bytes:
            yield start, part
            start, held, part = i + 1, 0, []
    if part:
        yield start, part


def stretches(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """First row and number of rows of consecutive parts of a column. Without its first text, no part
    has more than ``max_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return [(start, stop - start) for start, stop in zip(starts, [*starts[1:], len(texts)])]


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, then: Step = iter, schema: str = "doc_id long, ids binary",
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids: all token ids of the whole text and the end id, as little-endian unsigned
    32-bit integers.

    ``then`` takes these rows on in the same Python worker and gives rows of ``schema``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded, end = load_tokenizer(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            for start, rows in stretches(batch.column("text")):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), loaded.encode_column(part.column("text"), end)], ["doc_id", "ids"])

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), full_text(docs[text_col]).alias("text"))
    return rows.mapInArrow(lambda batches: then(encode(batches)), schema)

"""Byte-pair encoding with a SentencePiece vocabulary, by a table of each prefix's last token.

Merging can't reach back over the end of a finished prefix, so every prefix of a
text has one encoding and one last token. A token can follow another if merging
the two together yields just these two. Going through a word once, the only
vocabulary match that fits the prefix before it is that prefix's last token; the
tokens are then read off from the end.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from renewlens.llm.storage import text_blocks

SPACE = "▁"  # how vocabularies write a space
BLOCK_BYTES = 2 << 20  # text that is encoded at once
CACHED_WORDS = 400_000  # by each Python worker, about 250 bytes each


class _State(dict):
    """A state of the matching automaton: the longest end of the text read so far that begins a piece.

    Maps the next character to the next state; states are made when first needed.
    """

    __slots__ = ("automaton", "read", "pieces")

    def __init__(self, automaton: PieceAutomaton, read: str) -> None:
        self.automaton = automaton
        self.read = read
        ends = (read[i:] for i in range(len(read)))
        #: Length and id of every piece that ends here, the longest first.
        self.pieces = [(len(e), automaton.ids[e]) for e in ends if e in automaton.ids]

    def __missing__(self, char: str) -> _State:
        read = self.read + char
        while read not in self.automaton.beginnings:
            read = read[1:]
        self[char] = state = self.automaton.state(read)
        return state


class PieceAutomaton:
    """Finds all pieces that end at each character of a text, reading it once."""

    def __init__(self, ids: dict[str, int]) -> None:
        self.ids = ids
        self.beginnings = {p[:n] for p in ids for n in range(len(p) + 1)} | {""}
        self.states: dict[str, _State] = {}

    def state(self, read: str) -> _State:
        if read not in self.states:
            self.states[read] = _State(self, read)
        return self.states[read]


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does for byte-pair models with byte fallback.

    The model is used for its vocabulary and scores alone. Models with a text
    normaliser or without byte fallback are refused.
    """

    def __init__(self, model: bytes) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(vocabulary.is_byte, self.byte_ids)) or vocabulary.decode(vocabulary.encode("ﬁ  Å ")) != "ﬁ  Å ":
            raise ValueError("only byte-pair models with byte fallback and without normalisation are supported")
        special = {*self.byte_ids, *(i for i in range(size) if vocabulary.is_control(i) or vocabulary.is_unknown(i))}
        ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = {p: vocabulary.get_score(i) for p, i in ids.items()}
        spelled = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.spelled = [spelled.get(i, p.encode()) for i, p in enumerate(self.pieces)]
        self.start = PieceAutomaton(ids).state("")
        #: Where no piece crosses from a letter to a space, words are encoded one by one.
        crossing = any(" " in p.lstrip(" ") for p in ids)
        self.words = re.compile(r"(?s).+" if crossing else r" *[^ ]+| +")
        self.follows: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the adjacent parts that form the best-scored piece, the first if equal, until none do."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _can_follow(self, last: int, piece: int) -> bool:
        """Whether ``piece`` can be the token after ``last``; a negative ``last`` is the text's start or a byte."""
        parts = [self.pieces[piece]] if last < 0 else [self.pieces[last], self.pieces[piece]]
        self.follows[last * len(self.pieces) + piece] = fits = self.merged("".join(parts)) == parts
        return fits

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words; in ascending order, so that each continues the last one's table of prefixes."""
        last, size, states = [-1], [0], [self.start]  # of each prefix: its last token, that one's length, the state
        follows, count, previous = self.follows, len(self.pieces), ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            previous = word
            del last[shared + 1 :], size[shared + 1 :], states[shared + 1 :]
            state = states[shared]
            for end in range(shared + 1, len(word) + 1):
                state = state[word[end - 1]]
                states.append(state)
                for length, piece in state.pieces:
                    before = last[end - length]
                    fits = follows.get(before * count + piece)
                    if fits or fits is None and self._can_follow(before, piece):
                        last.append(piece)
                        size.append(length)
                        break
                else:  # a character outside the vocabulary
                    last.append(-1)
                    size.append(1)
            ids: list[int] = []
            end = len(word)
            while end:
                if last[end] < 0:
                    ids.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode()))
                else:
                    ids.append(last[end])
                end -= size[end]
            ids.reverse()
            self.known[word] = tuple(ids)

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of each whole text. Texts given together share the work on their new words."""
        split = [self.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        gc.disable()  # no cycles come up here, and looking for them would take a third of the time
        try:
            self.learn(set(chain.from_iterable(split)).difference(self.known))
        finally:
            gc.enable()
        for words in split:
            yield list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@cache
def _encoder(model: str) -> PieceEncoder:
    """One encoder for each Python worker."""
    with open(SparkFiles.get(model), "rb") as file:
        return PieceEncoder(file.read())


def encode_texts(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``; with ``decode`` also ``decoded``, the text they decode to.

    ``model`` is the path of a SentencePiece byte-pair model, which every executor
    gets a copy of. No begin or end marks are added. A null or empty text has no
    ids and decodes to an empty text. Other columns are kept, ``ids`` and
    ``decoded`` replaced. Needs ``text``.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rstrip("/").rpartition("/")[2]
    kept = [c for c in docs.columns if c.lower() not in {"ids", "decoded"}]
    docs = docs.select(*[f"`{c}`" for c in kept])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            ids, decoded = [], []
            for found in encoder.encode(block.column("text").to_pylist()):
                ids.append(np.array(found, np.int32))
                if decode:
                    decoded.append(encoder.decode(found))
            new = [pa.array(ids, pa.list_(pa.int32())), *([pa.array(decoded, pa.string())] if decode else [])]
            yield pa.RecordBatch.from_arrays([*block.columns, *new], [*kept, "ids", "decoded"][: len(kept) + len(new)])
        encoder.known.clear()  # the worker's next task may need the memory for something else

    new = [StructField("ids", ArrayType(IntegerType())), *([StructField("decoded", StringType())] if decode else [])]
    return docs.mapInArrow(encode, StructType([*docs.schema.fields, *new]))

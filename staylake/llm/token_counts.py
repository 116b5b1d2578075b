"""Token counts by greedy longest match, in time linear in the text."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from staylake.llm.common import blocks

#: Splits text into words, numbers, signs and blanks before matching, as byte-level vocabularies expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts a worker remembers before it starts anew.
REMEMBERED = 300_000


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Counts the pieces of a word without building them.

    The pieces form a trie. A node where matching can go no further has a
    failure link to the node for what remains after its longest pieces are
    taken off, and the number of pieces taken off on the way. A word is then
    read once, byte by byte: on a mismatch the counts along the failure links
    are added up. A word with a byte that no piece covers is one piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        step: dict[int, int] = {}  # node * 256 + byte -> node
        whole, depth = [False], [0]
        parent = [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                edge = node * 256 + byte
                if edge not in step:
                    step[edge] = len(whole)
                    whole.append(False)
                    depth.append(depth[node] + 1)
                    parent.append((node, byte))
                node = step[edge]
            if piece:
                whole[node] = True
        fail, popped = [-1] * len(whole), [0] * len(whole)
        for v in sorted(range(1, len(whole)), key=depth.__getitem__):
            if whole[v]:
                fail[v], popped[v] = 0, 1
                continue
            up, byte = parent[v]
            z, n = fail[up], popped[up]
            while z >= 0 and (z * 256 + byte) not in step:
                n += popped[z]
                z = fail[z]
            if z >= 0:
                fail[v], popped[v] = step[z * 256 + byte], n
        self._step, self._fail, self._popped = step, fail, popped

    def count(self, word: bytes) -> int:
        step, fail, popped = self._step, self._fail, self._popped
        node = total = 0
        for byte in word:
            while (after := step.get(node * 256 + byte)) is None:
                if fail[node] < 0:
                    return 1
                total += popped[node]
                node = fail[node]
            node = after
        while node:
            if fail[node] < 0:
                return 1
            total += popped[node]
            node = fail[node]
        return total


class _Remembered(dict):
    """Word -> pieces; a word is counted when it is first asked for."""

    def __init__(self, counter: PieceCounter):
        self._counter = counter

    def __missing__(self, word: str) -> int:
        n = self[word] = self._counter.count(word.encode())
        return n


def count_tokens(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_words`` (parts that the splitting pattern finds) of every whole text.

    ``vocabulary`` is a rank file; by default the English byte-level one in the
    folder that ``TOKENIZER_DIR`` names. It is read once and sent to the
    executors: vocabularies have a fixed size. Null and empty texts have no
    tokens. Rows are independent: nothing is shuffled.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    kind = docs.schema[doc_id].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Remembered(PieceCounter(pieces.value))
        split = regex.compile(SPLIT).findall
        for block in blocks(batches, text):
            tokens, words = [], []
            for body in block.column(text).to_pylist():
                parts = split(body or "")
                tokens.append(sum(map(known.__getitem__, parts)))
                words.append(len(parts))
            if len(known) > REMEMBERED:
                known.clear()
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(tokens, pa.int64()), pa.array(words, pa.int64())], names=[doc_id, "n_tokens", "n_words"])

    return docs.select(doc_id, text).mapInArrow(count, f"{doc_id} {kind}, n_tokens long, n_words long")

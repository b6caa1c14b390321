"""Token counts under a unigram tokenizer, without tokenizing a word twice.

The number of tokens of a word is that of its most probable segmentation. Its
forward scores depend on the letters before each position only, so words that
begin alike share them: the new words of a batch are visited in the order of a
trie, and each shared prefix is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
_MEMO_WORDS = 500_000


class UnigramCounter:
    """Counts of tokens by word. ``scores`` has the log probability of each piece.

    A character that no piece covers costs one token per UTF-8 byte, each with
    the lowest score of all pieces.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1.0
        self.counts: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        """The pieces of a SentencePiece model, scored by Zipf's law on their order in the file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        return cls({model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(ids, start=2)})

    def learn(self, words: Iterable[str]) -> None:
        """Store the number of tokens of each new word, scoring every prefix of the words once."""
        path = ""
        scores, tokens = [0.0], [0]
        for word in sorted({w for w in words if w not in self.counts}):
            text = WORD_START + word
            shared = 0
            for a, b in zip(path, text, strict=False):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "replace"))
                best, count = scores[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(text[start:end])
                    if piece is not None and scores[start] + piece > best:
                        best, count = scores[start] + piece, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            path = text
            self.counts[word] = tokens[-1]

    def total(self, words: list[str]) -> int:
        """The number of tokens of some words."""
        return sum(map(self.counts.__getitem__, words))


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each document.

    Words are separated by white space, which has no tokens of its own. A NULL
    or empty text has 0 of both. Rows are counted one by one, without a shuffle;
    repeated rows stay repeated and other columns are ignored. The model's file
    must be at the same path on all executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter.from_file(model_path)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").decode("utf-8", "replace").split()
                if len(counter.counts) > _MEMO_WORDS:
                    counter.counts.clear()
                counter.learn(words)
                n_words.append(len(words))
                n_tokens.append(counter.total(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")

"""Token counts under a unigram vocabulary, computed once per distinct word beginning.

The most probable split of a word into pieces extends the most probable splits of
its beginnings. Words are therefore put into a trie whose nodes keep the best score
of their prefix and its number of pieces: a new word computes only the part that no
earlier word began with, and its last node holds its count.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.corpus import document_function, read_table, utf8

#: The sentencepiece mark for the white space before a word.
SPACE = "▁"
#: Log-probability of a byte of a character that no piece covers.
BYTE_SCORE = -25.0
#: A word's letters past this depth are computed but not shared.
DEPTH = 40
#: Nodes and words that a task remembers.
MEMORY = 1_500_000


def read_pieces(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a sentencepiece model file.

    A unigram model has them. A BPE model has its merge order instead, most
    frequent first, which is turned into probabilities by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(s == int(s) for s in scores.values()):
        total = sum(1 / (n + 2) for n in range(len(scores)))
        order = sorted(scores, key=scores.get, reverse=True)
        return {p: -math.log((n + 2) * total) for n, p in enumerate(order)}
    return scores


class PieceTrie:
    """Counts the pieces of words; words with a common beginning share its scores."""

    def __init__(self, pieces: dict[str, float]):
        # The ends of pieces are entries too, without a score: where they end, so does the search for a last piece.
        self.ends = {p[i:]: None for p in pieces for i in range(1, len(p))} | pieces
        self.clear()

    def clear(self) -> None:
        self.root, self.nodes, self.counts = [0.0, 0, None], 0, {}

    def count(self, word: str) -> int:
        """Pieces in the best split of ``word``; of equally good ones, that with the shortest last piece."""
        if (known := self.counts.get(word)) is not None:
            return known
        if self.nodes + len(self.counts) > MEMORY:
            self.clear()
        path, ends = [self.root], self.ends
        for end, letter in enumerate(word, 1):
            above = path[-1]
            node = above[2].get(letter) if above[2] else None
            if node is None:
                size = len(letter.encode("utf-8", "replace"))
                best, count = above[0] + size * BYTE_SCORE, above[1] + size
                for start in range(end - 1, -1, -1):
                    score = ends.get(word[start:end], 0)
                    if score == 0:
                        break
                    if score is not None and path[start][0] + score > best:
                        best, count = path[start][0] + score, path[start][1] + 1
                node = [best, count, None]
                if end <= DEPTH:
                    self.nodes += 1
                    if above[2] is None:
                        above[2] = {}
                    above[2][letter] = node
            path.append(node)
        self.counts[word] = path[-1][1]
        return path[-1][1]


def with_token_count(docs: DataFrame, pieces: dict[str, float], name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of n_words and n_tokens.

    Words are split at ASCII white space, which belongs to the word after it.
    Characters outside the vocabulary count one token a byte. Null, empty and blank
    texts have no tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def make():
        trie = PieceTrie(sent.value)

        def one(x: bytes) -> tuple:
            words = x.split()
            count = trie.counts.get
            return len(words), sum(count(w) or trie.count(w) for w in (SPACE + w.decode("utf-8", "replace") for w in words))

        return one

    return docs.withColumn(name, document_function("n_words long, n_tokens long", make)(utf8(text)))


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of every document of the ``documents`` table.

    ``model_file`` is a sentencepiece model; unless given it is looked up in the
    folder that ``TOKENIZER_DIR`` names. Only the Spark driver reads it.
    """
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_count(docs, pieces, "tokens").select("doc_id", "tokens.*")

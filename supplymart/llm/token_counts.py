"""Token counts of texts under a unigram vocabulary, with work shared between words.

The distinct words of a batch are taken in sorted order, which is a depth-first
walk of their trie: forward scores computed for a prefix stay in place for
every word that continues it, and each word end keeps its token count.  Texts
are then counted by look-up.

Piece scores come from a SentencePiece file.  Where it ranks its pieces rather
than scoring them, a rank stands for a probability by Zipf's law.  A character
no piece covers costs one token per UTF-8 byte.

Defined results: a null, empty or blank text has no tokens; repeated rows
count alike; only the id and text columns are read.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CHARS_AT_ONCE = 1 << 23


def load_pieces(model_file: str) -> dict[str, float]:
    """Log probabilities of the text pieces of a SentencePiece model that ranks its pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    text = [i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = {model.id_to_piece(i): 1.0 - model.get_score(i) for i in text}
    total = math.log(sum(1 / rank for rank in ranked.values()))
    return {piece: -math.log(rank) - total for piece, rank in ranked.items()}


class UnigramCounter:
    """Counts the tokens of the most likely segmentation of words."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        lengths: dict[str, set[int]] = {}
        for piece in pieces:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        #: Lengths of the pieces that end in a character, longest first: of equal scores the longest piece wins.
        self.lengths = {last: sorted(found, reverse=True) for last, found in lengths.items()}

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct word; the word start mark is put before it."""
        counts: dict[str, int] = {}
        pieces, lengths, unknown = self.pieces, self.lengths, self.unknown
        previous, score, tokens = "", [0.0], [0]
        for word in sorted(words):
            marked = WORD_START + word
            shared = 0
            for a, b in zip(previous, marked):
                if a != b:
                    break
                shared += 1
            del score[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                last = marked[end - 1]
                best, count = score[end - 1] + unknown, tokens[end - 1] + len(last.encode("utf-8", "surrogatepass"))
                for length in lengths.get(last, ()):
                    if length <= end and (piece := pieces.get(marked[end - length : end])) is not None:
                        if (total := score[end - length] + piece) > best:
                            best, count = total, tokens[end - length] + 1
                score.append(best)
                tokens.append(count)
            counts[word] = tokens[-1]
            previous = marked
        return counts

    def count_texts(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; words are kept for ``CHARS_AT_ONCE`` characters at a time."""
        out: list[int] = []
        pending: list[bytes] = []
        held = 0

        def settle():
            distinct = set().union(*(t.split() for t in pending))
            named = {word.decode("utf-8", "surrogatepass"): word for word in distinct}
            tokens = {named[word]: n for word, n in self.count_words(named).items()}
            out.extend(sum(map(tokens.__getitem__, t.split())) for t in pending)
            pending.clear()

        for text in texts:
            pending.append((text or "").encode("utf-8", "surrogatepass"))
            held += len(pending[-1])
            if held > CHARS_AT_ONCE:
                settle()
                held = 0
        settle()
        return out


def token_count(text: str | Column, pieces: dict[str, float]) -> Column:
    """Number of tokens of a text column."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(UnigramCounter(pieces).count_texts(texts), index=texts.index, dtype="int64")

    return count(text)


def run_token_counts(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under a SentencePiece vocabulary (by default the one in ``TOKENIZER_DIR``)."""
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", token_count("text", pieces).alias("n_tokens"))

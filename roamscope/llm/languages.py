"""Language identification by unigram models over a fixed vocabulary.

Each language has a probability for every piece of a public subword
vocabulary.  A word can be cut into pieces in many ways; its probability is
the sum over all of them, which the forward algorithm takes in one pass, so no
single segmentation has to be right.  A text's score is the sum over its words.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.byte_level import tokenizer_file
from roamscope.llm.frames import process_cache, staged, texts_of
from roamscope.sources.tables import read_table

# Runs of letters; a longer run counts as several words, which bounds the work
# and the memory for a word.
WORD = re.compile(r"[^\W\d_]{1,24}")
# Probability of a letter that no known piece covers, in every language.
UNSEEN = 1e-9
UNDETERMINED = "und"
# Texts that are taken together, and how many scores (words times languages)
# are computed together and remembered.
TEXTS_AT_ONCE = 200
SCORES_AT_ONCE = 16_384
SCORES_KEPT = 480_000


def vocabulary(content: bytes) -> frozenset[str]:
    """Lower-case pieces of a sentencepiece model; one that starts a word
    begins with U+2581."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    return frozenset(model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not special(i))


def cuts(word: str, pieces, longest: int) -> list[tuple[int, int, str]]:
    """Every piece in a word, as (start, end, piece) by end; single letters
    always count, so that every word can be cut.  No piece has more than
    ``longest`` letters."""
    word = "▁" + word
    size = len(word)
    return [
        (i, j, word[i:j]) for j in range(1, size + 1) for i in range(max(0, j - longest), j) if word[i:j] in pieces or i + 1 == j
    ]


class WordScores:
    """Log-probabilities of words in each language, by the forward algorithm.

    New words of many texts are scored together: ``edges`` lead from the number
    of a piece's beginning, and the next letter, to the number of what both
    make.  Once more than ``SCORES_KEPT`` are remembered, all are forgotten."""

    def __init__(self, pieces: dict[str, list[float] | None], languages: int):
        numbers = {"": 0} | {piece: i for i, piece in enumerate(pieces, 1)}
        edges = np.array([0, *(numbers[piece[:-1]] << 21 | ord(piece[-1]) for piece in pieces)])
        self.targets = np.argsort(edges)
        self.edges = edges[self.targets]
        never, unseen = [0.0] * languages, [UNSEEN] * languages
        self.chances = np.array([never, *(pieces[p] or (unseen if len(p) == 1 else never) for p in pieces)])
        self.languages = languages
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, languages))

    def totals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text's summed scores, one for each language."""
        if self.scores.size > SCORES_KEPT:
            self.places, self.scores = {}, self.scores[:0]
        new = [word for word in dict.fromkeys(chain.from_iterable(texts)) if word not in self.places]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        step = max(1, SCORES_AT_ONCE // max(1, self.languages))
        scored = [self._forward(new[i : i + step]) for i in range(0, len(new), step)]
        self.scores = np.concatenate([self.scores, *scored])
        place = self.places.__getitem__
        return [self.scores[np.fromiter(map(place, words), np.int64, len(words))].sum(axis=0) for words in texts]

    def _forward(self, words: list[str]) -> np.ndarray:
        sizes = np.array([len(word) + 1 for word in words])
        width = int(sizes.max())
        letters = np.array(["▁" + word for word in words], f"U{width}").view(np.uint32).reshape(-1, width).astype(np.int64)
        reached = np.zeros((width + 1, len(words), self.languages))
        reached[0] = 1
        for start in range(width):
            within = np.flatnonzero(sizes > start)
            number = np.zeros(len(within), np.int64)
            for end in range(start + 1, width + 1):
                edge = number << 21 | letters[within, end - 1]
                at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                known = (self.edges[at] == edge) & (edge > 0)
                if end == start + 1:
                    reached[end, within[~known]] += reached[start, within[~known]] * UNSEEN
                within, number = within[known], self.targets[at[known]]
                if not len(within):
                    break
                reached[end, within] += reached[start, within] * self.chances[number]
        return np.log(reached[sizes, np.arange(len(words))])


@process_cache
def _process_scores(name: str) -> list[WordScores]:
    """Where a process keeps the scores for the models ``name`` over tasks."""
    return []


@dataclass
class LanguageModels:
    """``pieces``: for each piece its probability in each of ``languages``,
    and None for what only begins a piece."""

    languages: list[str]
    pieces: dict[str, list[float] | None]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self) -> WordScores:
        kept = _process_scores(self.name)
        if not kept:
            kept.append(WordScores(self.pieces, len(self.languages)))
        return kept[0]

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its probability against the others."""
        # The pattern for words also takes number signs such as fractions,
        # which are no letters; among letters they count alike in every language.
        words = [WORD.findall(text.lower()) if any(map(str.isalpha, text)) else [] for text in texts]
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        found = []
        for has_words, totals in zip(words, self.word_scores().totals(words)):
            best = int(totals.argmax())
            found.append((self.languages[best], float(1 / np.exp(totals - totals[best]).sum())) if has_words else (UNDETERMINED, 0.0))
        return found


def piece_probabilities(words: dict[str, int], pieces: frozenset[str], rounds: int = 2) -> dict[str, float]:
    """Fit one language's pieces to its word counts by expectation
    maximisation over all segmentations."""
    chance = defaultdict(lambda: 1e-3)
    longest = max(map(len, pieces), default=1)
    segmented = [(n, len(word) + 2, cuts(word, pieces, longest)) for word, n in words.items()]
    for _ in range(rounds):
        expected: dict[str, float] = defaultdict(float)
        for n, size, parts in segmented:
            forward, backward = [1.0] + [0.0] * (size - 1), [0.0] * (size - 1) + [1.0]
            for i, j, piece in parts:
                forward[j] += forward[i] * chance[piece]
            for i, j, piece in sorted(parts, reverse=True):
                backward[i] += backward[j] * chance[piece]
            for i, j, piece in parts:
                expected[piece] += n * forward[i] * chance[piece] * backward[j] / forward[-1]
        total = math.fsum(expected.values())
        chance = defaultdict(lambda: UNSEEN, {piece: count / total + UNSEEN for piece, count in expected.items()})
    return dict(chance)


def train_models(labelled: DataFrame, pieces: frozenset[str], documents_per_language: int = 200) -> LanguageModels:
    """Fit the models to ``doc_id``, ``text`` and ``lang``.

    Word counts of about ``documents_per_language`` whole documents of each
    language, picked by a hash of the id, are enough and bound what the
    driver holds.
    """
    labelled = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    # Staged, its size is known when Spark chooses the join.
    share = staged(labelled.groupBy("lang").agg((documents_per_language / F.count("*")).alias("share")), "shares")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    counted = (
        labelled.join(share, "lang")
        .where(place < F.col("share"))
        .select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}{1,24}', 0)")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    words: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, word, count in counted.toLocalIterator():
        words[lang][word] = count
    fitted = {lang: piece_probabilities(words[lang], pieces) for lang in sorted(words)}
    every = {piece for of_language in fitted.values() for piece in of_language}
    beginnings = dict.fromkeys(piece[:i] for piece in every for i in range(1, len(piece)))
    return LanguageModels(list(fitted), beginnings | {p: [of.get(p, UNSEEN) for of in fitted.values()] for p in every})


def held_out(identifier) -> F.Column:
    """Rows that are never learned from: a quarter, by the CRC of the id."""
    return F.coalesce(F.crc32(identifier.cast("string")) % 4 == 2, F.lit(False))


def language_of(models: LanguageModels, text) -> F.Column:
    """The language of a whole text as a struct of ``lang`` and ``score``.

    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text if the models were trained on nothing.
    """

    @F.arrow_udf("lang STRING, score DOUBLE")
    def identify(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(at, TEXTS_AT_ONCE) for at in range(0, len(texts), TEXTS_AT_ONCE))
        found = [one for part in parts for one in models.identify(list(texts_of(part)))]
        names, scores = ([f[i] for f in found] for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents")
    learned = documents.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    models = train_models(learned, vocabulary(tokenizer_file("piece_bpe_32k.model")))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(models, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

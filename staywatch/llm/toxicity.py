"""Toxicity of texts by a support vector machine with a string kernel.

The kernel counts the letter sequences that two strings share, also with other
letters in between, and discounts each by the length it spans.  An insult with
a letter put in, or with another ending, therefore stays similar to the one that
was learnt.  Texts are compared with a fixed set of landmark strings only
(Nyström's approximation), which turns each into a short vector for a linear
support vector machine.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.rows import in_sample
from staywatch.llm.storage import stored

LANDMARKS = 128
#: At most about so many labelled documents are learnt from, chosen by a hash of their identifier.
TRAINING_DOCUMENTS = 12_000
#: Shared sequences have this many letters; each letter they span costs this factor.
ORDER, DECAY = 3, 0.6
#: A landmark stands in more toxic texts than chance gives, by so many standard deviations.
CLEAR_SURPLUS = 4.0
#: Less similar words add nothing; a landmark with one letter put in counts as so similar at least.
SIMILAR = 0.6
#: A word can be similar to a landmark only if it has this share of its different letters.
SHARED_LETTERS = 0.75
#: Longer words, such as text written without spaces, are compared in overlapping pieces.
LONGEST_WORD = 24
REMEMBERED_WORDS = 500_000
_MARKS = b".,;:!?\"'()[]{}<>*_-~|/\\"
_LETTER = rb"(?:[!-\x7f]|[\xc2-\xf4][\x80-\xbf]+)"
_SPACED = re.compile(rb"(?<!\S)" + _LETTER + rb"(?:\s+" + _LETTER + rb"(?!\S)){2,}")


def text_words(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation marks, so that marks put into a word don't hide it.

    Three or more single letters in a row are one word.
    """
    plain = (text or "").lower().encode("utf-8", "replace").translate(None, _MARKS)
    return _SPACED.sub(lambda letters: b"".join(letters[0].split()), plain).split()


# -- kernel ----------------------------------------------------------------------


def _letters(words: list[bytes]) -> np.ndarray:
    return np.array([np.frombuffer(w[:LONGEST_WORD].ljust(LONGEST_WORD, b"\0"), np.uint8) for w in words], np.uint8).reshape(-1, LONGEST_WORD)


_GAPS = np.tril(DECAY ** np.maximum(np.subtract.outer(np.arange(LONGEST_WORD), np.arange(LONGEST_WORD)), 0.0)).astype(np.float32)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The subsequence kernel of the words in each row of ``a`` and ``b`` (letters, padded with 0)."""
    a, b = (words[:, : max(int((words > 0).any(axis=0).sum()), 1)] for words in (a, b))
    gaps_a, gaps_b = (_GAPS[: words.shape[1], : words.shape[1]] for words in (a, b))
    same = ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] > 0)).astype(np.float32) * DECAY**2
    ends = same
    for _ in range(ORDER - 1):
        before = gaps_a @ ends @ gaps_b.T
        ends = np.zeros_like(same)
        ends[:, 1:, 1:] = before[:, :-1, :-1]
        ends *= same
    return ends.sum(axis=(1, 2), dtype=np.float64)


def _letter_sets(words: list[bytes]) -> np.ndarray:
    """A bit for each different letter of a word."""
    bits = np.uint64(1) << (_letters(words) & np.uint8(63)).astype(np.uint64)
    return np.bitwise_or.reduce(np.where(_letters(words) > 0, bits, np.uint64(0)), axis=1)


@dataclass
class Landmarks:
    """Landmark words, and what a text shares with each of them."""

    words: list[bytes]
    known: dict[bytes, np.ndarray | None] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.letters, self.sets = _letters(self.words), _letter_sets(self.words)
        self.norms = np.sqrt(np.maximum(kernel(self.letters, self.letters), 1e-12))
        self.needed = np.ceil(SHARED_LETTERS * np.bitwise_count(self.sets))
        self.sizes = np.array([len(word) for word in self.words])
        self.longest = min(2 * int(self.sizes.max()), LONGEST_WORD)

    def __getstate__(self):
        return {"words": self.words}

    def __setstate__(self, state):
        self.__init__(state["words"])

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text the summed similarity of its words to every landmark."""
        words = [self._pieces(text_words(text)) for text in texts]
        fresh = set().union(*words)
        if len(self.known) + len(fresh) > REMEMBERED_WORDS:
            self.known = {}
        self._learn(list(fresh - self.known.keys()))
        out = np.zeros((len(texts), len(self.words)))
        for row, some in zip(out, words):
            for similar in filter(None, map(self.known.__getitem__, some)):
                row[similar[0]] += similar[1]
        return out

    def _pieces(self, words: list[bytes]) -> list[bytes]:
        """Words too long to resemble a landmark become pieces, marked by a space in front.

        A landmark with one letter put in lies in one of the pieces as a whole.
        """
        if not words or len(max(words, key=len)) <= self.longest:
            return words
        step, out = max(1, self.longest - int(self.sizes.max()) - 1), []
        for word in words:
            last = len(word) - self.longest
            out += [word] if last <= 0 else [b" " + word[at : at + self.longest] for at in (*range(0, last, step), last)]
        return out

    def _learn_pieces(self, pieces: list[bytes], chunk: int = 4096) -> None:
        """A piece holds a landmark if it has the landmark's sequences, whatever else is in it."""
        for at in range(0, len(pieces), chunk):
            some = [piece[1:] for piece in pieces[at : at + chunk]]
            piece, mark = np.nonzero(np.bitwise_count(_letter_sets(some)[:, None] & self.sets) >= self.needed)
            letters, found = _letters(some), defaultdict(list)
            for i in range(0, len(piece), chunk):
                own, marks = piece[i : i + chunk], mark[i : i + chunk]
                values = kernel(letters[own], self.letters[marks]) / self.norms[marks] ** 2
                for place in np.flatnonzero(values >= DECAY - 1e-4):
                    found[own[place]].append((marks[place], min(max(values[place], SIMILAR), 1.0)))
            for place, pairs in found.items():
                marks, values = zip(*pairs)
                self.known[pieces[at + place]] = (np.array(marks), np.array(values))

    def _learn(self, words: list[bytes], chunk: int = 4096) -> None:
        self.known.update(dict.fromkeys(words))
        self._learn_pieces([word for word in words if word[:1] == b" "])
        # Sorted by length, so that the letters of short words are compared without padding.
        sizable = sorted((word for word in words if ORDER <= len(word) <= self.longest and word[:1] != b" "), key=len)
        for at in range(0, len(sizable), chunk):
            some = sizable[at : at + chunk]
            sizes = np.array([len(word) for word in some])[:, None]
            shared = np.bitwise_count(_letter_sets(some)[:, None] & self.sets)
            word, mark = np.nonzero((shared >= self.needed) & (sizes <= 2 * self.sizes) & (2 * sizes >= self.sizes))
            if not len(word):
                continue
            letters = _letters(some)
            passed = np.unique(word)
            norms = np.ones(len(some))
            norms[passed] = np.sqrt(np.maximum(kernel(letters[passed], letters[passed]), 1e-12))
            common = np.concatenate(
                [kernel(letters[word[i : i + chunk]], self.letters[mark[i : i + chunk]]) for i in range(0, len(word), chunk)]
            )
            values = common / (norms[word] * self.norms[mark])
            # One more letter lengthens what a shared sequence spans by one at most, however short the landmark is.
            put_in = (sizes[word, 0] == self.sizes[mark] + 1) & (common >= (DECAY - 1e-4) * self.norms[mark] ** 2)
            values = np.where(put_in, np.maximum(values, SIMILAR), values)
            near = values >= SIMILAR
            for one in np.unique(word[near]):
                own = near & (word == one)
                self.known[some[one]] = (mark[own], values[own])


# -- learning --------------------------------------------------------------------


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1; 0.5 is the machine's boundary."""
        margin = squash(self.landmarks.features(texts)) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin, -30, 30)))


def squash(features: np.ndarray) -> np.ndarray:
    """A few insults tell as much as many."""
    return np.minimum(features, 3.0)


def find_landmarks(labelled: DataFrame, count: int = LANDMARKS) -> list[bytes]:
    """The words that set toxic texts apart most, from ``text, toxic``.

    Texts are counted by family, the least hash of their word pairs: copies of
    one toxic text would otherwise make all its words look like insults.
    """

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                every = text_words(text)
                family = min((xxhash.xxh32_intdigest(a + b" " + b) for a, b in zip(every, every[1:])), default=0)
                words = [word for word in set(every) if ORDER <= len(word) <= LONGEST_WORD]
                yield pd.DataFrame({"word": words, "toxic": toxic, "family": family}).astype({"word": object})

    families = labelled.mapInPandas(words_of, "word binary, toxic int, family long").distinct()
    toxic = F.sum("toxic").alias("toxic")
    counted = families.groupBy("word").agg(toxic, F.count("*").alias("all")).where("toxic >= 3")
    sizes = labelled.agg(toxic, F.count("*").alias("all")).first()
    share = (sizes["toxic"] or 0) / max(sizes["all"], 1)
    surplus = (F.col("toxic") - share * F.col("all")) / F.sqrt(F.col("all") * max(share * (1 - share), 1e-9))
    best = counted.where((surplus >= CLEAR_SURPLUS) & (2 * F.col("toxic") > F.col("all"))).orderBy(surplus.desc(), "word").limit(count)
    return [bytes(row["word"]) for row in best.select("word").collect()]


def labelled_texts(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", max_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """``text, toxic`` of about ``max_documents`` labelled documents, or of all if there are fewer.

    The labels are sampled first, so the broadcast side has that size at most,
    whatever the number of documents and labels.
    """
    known = labels.select(id_column, F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, max_documents / max(known.count(), 1))
    sample = known.where(in_sample(id_column, share))
    return stored(docs.select(id_column, "text").join(F.broadcast(sample), id_column).select("text", "toxic"), "labelled")


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from a bounded table of ``text, toxic`` (0 or 1); rows with a null in either are left out.

    The Spark driver gets one vector of :data:`LANDMARKS` numbers for each
    document that is learnt from.
    """
    sample = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
    landmarks = Landmarks(find_landmarks(sample) or [b"\0" * ORDER])
    shared = labelled.sparkSession.sparkContext.broadcast(landmarks)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = squash(shared.value.features(batch["text"].tolist())).astype(np.float32)
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [row.tobytes() for row in features]})

    rows = sample.mapInPandas(vectors, "toxic int, features binary").toPandas()
    inputs = np.frombuffer(b"".join(map(bytes, rows["features"])), np.float32).reshape(len(rows), -1).astype(float)
    weights, bias, slope = _train(inputs, rows["toxic"].to_numpy(), landmarks)
    return ToxicityModel(landmarks, weights, bias, slope)


def _train(inputs: np.ndarray, toxic: np.ndarray, landmarks: Landmarks) -> tuple[np.ndarray, float, float]:
    """A linear machine with squared hinge loss on the Nyström vectors of the texts.

    Returned weights apply to the similarities themselves.
    """
    size = len(landmarks.words)
    if not len(inputs) or toxic.min() == toxic.max():
        return np.zeros(size), -1.0 if not len(inputs) or toxic.max() == 0 else 1.0, 4.0
    i, j = np.divmod(np.arange(size * size), size)
    between = kernel(landmarks.letters[i], landmarks.letters[j]) / (landmarks.norms[i] * landmarks.norms[j])
    values, vectors = np.linalg.eigh(between.reshape(size, size))
    project = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    x = np.column_stack([inputs @ project, np.ones(len(inputs))])
    y = np.where(toxic == 1, 1.0, -1.0)
    cost = np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / (y < 0).mean()) / len(y)
    solution = np.zeros(size + 1)
    ridge = np.diag([1e-4] * size + [1e-8])
    for _ in range(30):  # Newton steps over the texts inside the margin
        inside = y * (x @ solution) < 1
        held, weight = x[inside], cost[inside]
        fresh = np.linalg.solve((held.T * weight) @ held + ridge, (held.T * weight) @ y[inside])
        if np.allclose(fresh, solution, atol=1e-6):
            break
        solution = 0.5 * (solution + fresh)
    # A text without any sign of either class lies on the boundary and must count as clean.
    return project @ solution[:-1], float(solution[-1]) - 1e-3, 4.0


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; null and empty texts score as texts without insults."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.scores(texts.iloc[at : at + 200].tolist()) for at in range(0, len(texts), 200)]
        return pd.Series(np.concatenate([np.empty(0), *parts]))

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.col(text_column)))

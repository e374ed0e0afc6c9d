"""The languages of a text, as a mixture.

Each language is a distribution over character trigrams, learnt from labelled
documents.  A text is taken as a mixture of languages: expectation-maximisation
finds their proportions, and a language joins the set only if it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.rows import in_sample

#: Trigrams are hashed into so many cells.
CELLS = 1 << 15
#: At most about so many labelled documents are learnt from, chosen by a hash of their text.
TRAINING_DOCUMENTS = 50_000
#: A further language must raise the log-likelihood by this many times the logarithm of the number of trigrams.
PENALTY = 3.0


@dataclass
class LanguageModel:
    languages: list[str]
    chances: np.ndarray  #: of each cell (row) in each language (column)

    def mixture(self, text: str | None) -> dict[str, float]:
        """The languages of a text with their proportions, largest first; empty without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return {}
        counts = trigram_counts(text)
        cells = np.flatnonzero(counts)
        if not len(cells):
            return {}
        counts, chances = counts[cells].astype(float), self.chances[cells]
        total = counts.sum()
        shares = _maximise(counts, chances)
        order = np.argsort(-shares, kind="stable")
        alone = counts @ np.log(chances)
        chosen, best = [int(np.argmax(alone))], float(alone.max())
        parts = np.ones(1)
        for language in order:
            if language in chosen or shares[language] * total < 1:
                continue
            wider = [*chosen, int(language)]
            split = _maximise(counts, chances[:, wider])
            likelihood = float(counts @ np.log(chances[:, wider] @ split))
            if likelihood - best <= PENALTY * np.log(total + 1):
                break
            chosen, best, parts = wider, likelihood, split
        ranked = sorted(zip(parts, chosen), key=lambda pair: (-pair[0], pair[1]))
        return {self.languages[language]: float(part) for part, language in ranked}


def _maximise(counts: np.ndarray, chances: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Expectation-maximisation of the proportions."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds):
        weighted = counts / (chances @ shares)
        fresh = shares * (weighted @ chances) / counts.sum()
        settled = np.abs(fresh - shares).max() < 1e-3
        shares = fresh
        if settled:
            break
    return shares


def trigram_counts(text: str) -> np.ndarray:
    """How often each cell's trigrams occur; case, digits and punctuation don't matter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = np.where((codes >= 97) & (codes <= 122) | (codes >= 0xAA), codes, 32)
    letters = np.concatenate(([32], letters, [32])).astype(np.uint32)
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
    hashed = (letters[:-2] * np.uint32(2654435761)) ^ (letters[1:-1] * np.uint32(2246822519)) ^ (letters[2:] * np.uint32(3266489917))
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.bincount(hashed >> np.uint32(17), minlength=CELLS)


def learn_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from rows of ``text, lang``; rows with a null in either are left out.

    What reaches the Spark driver is one count per language and cell.
    """
    known = labelled.select("text", "lang").dropna()
    share = min(1.0, max_documents / max(known.count(), 1))
    sample = known.where(in_sample("text", share))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(lambda: np.zeros(CELLS, np.int64))
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                sums[language] += trigram_counts(text)
        for language, counts in sums.items():
            cells = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": language, "cell": cells, "n": counts[cells]})

    counts = sample.mapInPandas(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    seen = np.zeros((CELLS, len(languages)))
    seen[table["cell"].astype(int), table["lang"].map(languages.index).astype(int)] = table["n"]
    return LanguageModel(languages, (seen + 0.5) / (seen.sum(axis=0) + 0.5 * CELLS))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``found``: ``lang_pred``, its proportion ``score``, and ``languages``, the whole set with proportions.

    ``lang_pred`` is ``und`` with score 0 for null texts and those without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.mixture(text) for text in texts]
        best = [next(iter(one.items()), ("und", 0.0)) for one in found]
        return pd.DataFrame(
            {"lang_pred": [name for name, _ in best], "score": [min(part, 1.0) for _, part in best], "languages": found}
        )

    kind = "lang_pred string, score double, languages map<string,double>"
    return docs.withColumn("found", F.pandas_udf(identify, kind)(F.col(text_column)))

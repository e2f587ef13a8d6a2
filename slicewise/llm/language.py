"""Language identification with unigram models that sum over all segmentations.

Every language has its own probabilities for the pieces of a fixed public
vocabulary. A word's probability is the sum over all ways to cut it into pieces,
computed by the forward algorithm, and a text's is the product over its words.
The piece probabilities are fitted by expectation maximisation to a bounded
sample of labelled texts.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_PER_LANGUAGE = 500
ROUNDS = 3
UNKNOWN = 1e-7
# Longer words take no part in fitting, where their chances would leave the range of numbers.
LONGEST_FITTED = 40
# Sums below this are scaled up by its inverse in scoring, so words can have any length.
SMALL = 1e-120
START = "▁"
UNDETERMINED = "und"

# ASCII letters in lower case and all bytes of other letters stay, the rest separates words.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a public tokenizer that a word of letters can hold; the default folder is TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i)}
    return sorted(p for p in pieces if p.strip(START).isalpha())


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split()


def _cut(words: list[str], index: dict[str, int], longest: int) -> np.ndarray:
    """For words of one length: the piece that ends at each place with each length, by number.

    The last number but one stands for a single unknown character, the last for
    no piece; `longest` is the length of the longest piece.
    """
    n, unknown, none = len(words[0]), len(index), len(index) + 1
    spans = [(end, size) for end in range(1, n + 1) for size in range(1, min(longest, end) + 1)]
    table = np.full((n + 1, min(longest, n) + 1, len(words)), none, np.int32)
    for end, size in spans:
        other = unknown if size == 1 else none
        table[end, size] = [index.get(w[end - size : end], other) for w in words]
    return table


def _forward(table: np.ndarray, chances: np.ndarray, scale: np.ndarray | None = None) -> np.ndarray:
    """Summed chance of all ways to cut each prefix: place, word, language.

    With `scale`, sums that get small are scaled up, and the logarithm of what that
    takes off again is added to it.
    """
    n, longest = len(table) - 1, table.shape[1] - 1
    sums = np.zeros((n + 1, table.shape[2], chances.shape[1]))
    sums[0] = 1
    for end in range(1, n + 1):
        for size in range(1, min(longest, end) + 1):
            sums[end] += sums[end - size] * chances[table[end, size]]
        if scale is not None and sums[end].min(initial=1) < SMALL:
            small = sums[end] < SMALL
            sums[max(0, end - longest) : end + 1, small] /= SMALL
            scale[small] += np.log(SMALL)
    return sums


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words of each length with their places, the start mark put before them."""
    groups: dict[int, tuple[list[int], list[str]]] = defaultdict(lambda: ([], []))
    for place, raw in enumerate(words):
        word = START + raw.decode(errors="ignore").lower()
        groups[len(word)][0].append(place)
        groups[len(word)][1].append(word)
    for length, (places, found) in groups.items():
        step = max(1, 300_000 // length)
        for i in range(0, len(found), step):
            yield np.array(places[i : i + step]), found[i : i + step]


def word_scores(words: list[bytes], index: dict[str, int], chances: np.ndarray) -> np.ndarray:
    """The log probability of each word in each language."""
    scores, longest = np.zeros((len(words), chances.shape[1])), max(map(len, index), default=1)
    for places, same_length in _by_length(words):
        scale = np.zeros((len(places), chances.shape[1]))
        sums = _forward(_cut(same_length, index, longest), chances, scale)
        scores[places] = np.log(sums[-1]) + scale
    return scores


def fit_pieces(counts: dict[bytes, int], index: dict[str, int]) -> np.ndarray:
    """Piece probabilities of one language, from how often each word occurs."""
    words, longest = [w for w in counts if len(w) <= LONGEST_FITTED], max(map(len, index), default=1)
    weight = np.array([counts[w] for w in words], float)
    tables = [(places, _cut(same_length, index, longest)) for places, same_length in _by_length(words)]
    chances = np.full((len(index) + 2, 1), 1 / (len(index) + 1))
    chances[-1] = 0
    for _ in range(ROUNDS):
        used = np.zeros(len(chances))
        for places, table in tables:
            ahead = _forward(table, chances)[:, :, 0]
            n = len(table) - 1
            behind = np.zeros_like(ahead)
            behind[n] = weight[places] / ahead[n]
            for end in range(n, 0, -1):
                for size in range(1, min(longest, end) + 1):
                    chance = chances[table[end, size], 0] * behind[end]
                    used += np.bincount(table[end, size], ahead[end - size] * chance, len(chances))
                    behind[end - size] += chance
        chances[:, 0] = (used + 0.01) / (used.sum() + 0.01 * len(used))
        chances[-2] = max(chances[-2, 0], UNKNOWN)
        chances[-1] = 0
    return chances[:, 0]


@dataclass(frozen=True)
class Languages:
    """Languages, their shares among the labelled texts, and a column of piece probabilities for each."""

    names: list[str]
    shares: np.ndarray
    index: dict[str, int]
    chances: np.ndarray


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", vocabulary_path: str | None = None
) -> Languages:
    """Fit a model for every language named in `lang_col`.

    About SAMPLE_PER_LANGUAGE different texts of each language are read at most, picked by
    a hash of the text; copies count once. Null texts and null languages are left out.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    texts = F.greatest(F.approx_count_distinct(F.xxhash64("text")), F.lit(1))
    counts = rows.groupBy("lang").agg(F.count("*").alias("rows"), texts.alias("texts")).orderBy("lang").collect()
    sizes = {r["lang"]: r["rows"] for r in counts}
    index = {p: i for i, p in enumerate(vocabulary(vocabulary_path))}
    if not sizes:
        return Languages([], np.zeros(0), index, np.zeros((len(index) + 2, 0)))
    names = list(sizes)
    share = F.element_at(
        F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, SAMPLE_PER_LANGUAGE / r["texts"]))]), F.col("lang")
    )
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                seen[lang].update(_words(text.as_py()))
            found = [(lang, word, n) for lang, words in seen.items() for word, n in words.items()]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            kinds = [pa.string(), pa.binary(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "word", "n"])

    def fit(table: pa.Table) -> pa.Table:
        counts: Counter = Counter()
        for word, n in zip(table["word"].to_pylist(), table["n"].to_pylist(), strict=True):
            counts[word] += n
        return pa.table({"lang": table["lang"][:1], "chances": pa.array([fit_pieces(counts, index).tolist()])})

    sample = rows.where("text is not null").where(picked).dropDuplicates(["lang", "text"])
    counted = sample.mapInArrow(count, "lang string, word binary, n long")
    fitted = counted.groupBy("lang").applyInArrow(fit, "lang string, chances array<double>").collect()
    found = {r["lang"]: r["chances"] for r in fitted}
    names = [n for n in names if n in found]
    shares = np.array([sizes[n] for n in names], float)
    chances = np.array([found[n] for n in names]).T if names else np.zeros((len(index) + 2, 0))
    return Languages(names, shares / max(1, shares.sum()), index, chances)


def identify_language(docs: DataFrame, model: Languages, text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text.

    Returns one row per input row: `row` (the input row), `language`, and
    `confidence`, the language's probability among all that were learned. A text
    that is null or has no letter is `und` with confidence 0, as is every text
    if no language was learned.
    """
    rows = docs.select(F.struct("*").alias("row"))
    schema = T.StructType(rows.schema.fields[:]).add("language", "string").add("confidence", "double")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place: defaultdict = defaultdict()
            place.default_factory = place.__len__
            texts, lettered = [], []
            for item in batch["row"].field(text_col):
                text = item.as_py() or ""
                lettered.append(any(map(str.isalpha, text)))
                words = _words(text) if lettered[-1] else []
                texts.append(np.fromiter(map(place.__getitem__, words), np.int32, len(words)))
            scores = word_scores(list(place), model.index, model.chances)
            names, sure = [], []
            for words, letters in zip(texts, lettered, strict=True):
                if not letters or not model.names:
                    names.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                total = scores[words].sum(axis=0) + np.log(model.shares)
                chance = np.exp(total - total.max())
                names.append(model.names[int(chance.argmax())])
                sure.append(float(chance.max() / chance.sum()))
            yield pa.record_batch(
                {"row": batch["row"], "language": pa.array(names, pa.string()), "confidence": pa.array(sure, pa.float64())}
            )

    return rows.mapInArrow(identify, schema)

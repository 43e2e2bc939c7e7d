"""Language of every word of a text by a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import drop_kept, map_texts
from quarry.llm.samples import hashed_sample
from quarry.session import read_table

UNDETERMINED = "und"
FEATURES = 1 << 17
CHAIN_WORDS = 32
CACHED_LETTERS = 2_000_000
LETTERS_AT_ONCE = 200_000
SLICE_BYTES = 2 << 20
LEXICON_WORDS = 2000
SCORED_WORDS = (256, 64, 16, 4, 1)
LEAST_SCORED = 100


WORD = re.compile(r"[^\W\d_]{1,256}")


def split_words(text: str) -> list[str]:
    """The words of a text in lower case; marks like ``²`` that aren't letters make no word.

    More than 256 letters without a break, as in scripts without spaces, are several words.
    """
    words = WORD.findall(text.lower())
    return words if text.isascii() else [w for w in words if w.isalpha() or any(map(str.isalpha, w))]


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Places of words of similar length, few enough for one padded table of letters."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(length, kind="stable")
    start = 0
    while start < len(order):
        most = start + max(1, LETTERS_AT_ONCE // int(length[order[start]]))
        longest = int(length[order[min(most, len(order)) - 1]])
        end = start + max(1, LETTERS_AT_ONCE // longest)
        yield order[start:end]
        start = end


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, and which of them are present.

    They are prefixes and suffixes of up to four letters, all letter pairs and triples
    with the word's borders, and the language whose lexicon lists the word.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    width = int(length.max(initial=1))
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
    letters = np.zeros((len(words), width + 2), np.uint64)
    letters[:, 0] = 1
    letters[:, 1:-1] = codes
    letters[np.arange(len(words)), length + 1] = 2
    place = np.arange(width + 2)

    def mixed(value: np.ndarray, kind: int) -> np.ndarray:
        return ((value + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(FEATURES)

    base = np.uint64(1_000_003)
    pairs = letters[:, :-1] * base + letters[:, 1:]
    triples = pairs[:, :-1] * base + letters[:, 2:]
    columns = [mixed(pairs, 1), mixed(triples, 2)]
    present = [place[1:] <= length[:, None] + 1, place[2:] <= length[:, None] + 1]
    head, tail = np.full(len(words), 1, np.uint64), np.full(len(words), 2, np.uint64)
    rows = np.arange(len(words))
    for n in range(1, 5):
        head = head * base + letters[:, min(n, width + 1)]
        tail = tail * base + letters[rows, np.maximum(length + 1 - n, 0)]
        columns += [mixed(head, 10 + n)[:, None], mixed(tail, 20 + n)[:, None]]
        present += [(length >= n)[:, None]] * 2
    listed = np.fromiter((lexicon.get(w, -1) for w in words), np.int64, len(words))
    columns.append(mixed(np.maximum(listed, 0).astype(np.uint64), 30)[:, None])
    present.append((listed >= 0)[:, None])
    return np.hstack(columns).astype(np.int64), np.hstack(present)


def _weights_of(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.exp(scores - scores.max(axis=-1, keepdims=True)), np.exp(transitions - transitions.max())


def marginals(
    scores: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    before: np.ndarray | None = None,
    after: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of words.

    Returns the probability of each label at each word, and the expected number of moves
    from each label to each other. ``before`` and ``after`` weigh the labels of a chain's
    first and last word by the text around the chain.
    """
    n, steps, labels = scores.shape
    emit, move = _weights_of(scores, transitions)
    inside = np.arange(steps) < lengths[:, None]
    after = np.ones((n, labels)) if after is None else after
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    state = np.ones((n, labels)) if before is None else before
    for t in range(steps):
        state = emit[:, t] * (state @ move if t else state)
        state /= state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    backward[:, -1] = after
    for t in range(steps - 2, -1, -1):
        state = (emit[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] = np.where(inside[:, t + 1, None], state / state.sum(axis=1, keepdims=True), after)
    both = forward * backward
    coming = emit[:, 1:] * backward[:, 1:]
    total = np.einsum("ntl,ntl->nt", forward[:, :-1] @ move, coming)
    left = forward[:, :-1] * (inside[:, 1:] / total)[:, :, None]
    moves = left.reshape(-1, labels).T @ coming.reshape(-1, labels) * move
    return both / both.sum(axis=2, keepdims=True), moves


def border_weights(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, chains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``before`` and ``after`` of chains that continue each other; text i has ``chains[i]`` of them.

    The label weights that leave a chain depend linearly on those that enter it. That matrix
    is found for all chains at once, so only one step per chain follows the order of the text.
    """
    n, steps, labels = scores.shape
    before, after = np.ones((n, labels)), np.ones((n, labels))
    joined = np.flatnonzero(np.repeat(chains > 1, chains))
    if not len(joined):
        return before, after
    emit, move = _weights_of(scores[joined], transitions)
    through = np.zeros((n, labels, labels))
    passed = emit[:, 0, :, None] * np.eye(labels)
    for t in range(1, steps):
        longer = (passed.reshape(-1, labels) @ move).reshape(passed.shape) * emit[:, t, None, :]
        longer /= longer.sum(axis=(1, 2), keepdims=True)
        passed = np.where((t < lengths[joined])[:, None, None], longer, passed)
    through[joined] = passed
    first = np.cumsum(chains) - chains
    for place in range(1, int(chains.max())):
        at = first[chains > place] + place
        state = np.einsum("nk,nkl->nl", before[at - 1], through[at - 1]) @ move
        before[at] = state / state.sum(axis=1, keepdims=True)
    for place in range(int(chains.max()) - 1, 0, -1):
        at = first[chains > place] + place
        state = np.einsum("nkl,nl->nk", through[at], after[at]) @ move.T
        after[at - 1] = state / state.sum(axis=1, keepdims=True)
    return before, after


@dataclass
class LanguageField:
    """Weights of the random field, and the emission scores of words seen so far."""

    labels: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    emissions: np.ndarray | None = None
    letters: int = 0

    def score_words(self, words: list[str]) -> np.ndarray:
        scores = np.empty((len(words), len(self.labels)), self.weights.dtype)
        for places in by_length(words):
            ids, present = word_features([words[i] for i in places], self.lexicon)
            scores[places] = (self.weights[ids] * present[:, :, None]).sum(axis=1)
        return scores

    def word_rows(self, words: list[list[str]]) -> np.ndarray:
        fresh = set(chain.from_iterable(words)).difference(self.known)
        if self.emissions is None or self.letters + sum(map(len, fresh)) > CACHED_LETTERS:
            self.known, self.letters = {}, 0
            self.emissions = np.empty((0, len(self.labels)), self.weights.dtype)
            fresh = set(chain.from_iterable(words))
        new = sorted(fresh)
        self.letters += sum(map(len, new))
        self.emissions = np.concatenate([self.emissions, self.score_words(new)])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)

    def label_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of all words in order, and the number of words of each text.

        Each text is one chain of words, worked on in pieces of 32 that know what surrounds them.
        """
        words = [split_words(text) for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        rows = self.word_rows(words)
        chains = -(-counts // CHAIN_WORDS)
        first = np.repeat(np.cumsum(counts) - counts, chains)
        order = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
        starts = first + order * CHAIN_WORDS
        lengths = np.minimum(np.repeat(counts, chains) - order * CHAIN_WORDS, CHAIN_WORDS)
        inside = np.arange(CHAIN_WORDS) < lengths[:, None]
        at = np.where(inside, starts[:, None] + np.arange(CHAIN_WORDS), 0)
        if not len(rows):
            return np.empty((0, len(self.labels))), counts
        scores = np.where(inside[:, :, None], self.emissions[rows[at]], 0.0)
        around = border_weights(scores, self.transitions, lengths, chains)
        return marginals(scores, self.transitions, lengths, *around)[0][inside], counts

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language with the largest mean probability over a text's words, and that mean."""
        shares, counts = self.label_words(texts)
        total = np.vstack([np.zeros((1, len(self.labels))), np.cumsum(shares, axis=0, dtype=np.float64)])
        ends = np.cumsum(counts)
        mean = (total[ends] - total[ends - counts]) / np.maximum(counts, 1)[:, None]
        best = mean.argmax(axis=1)
        names = [self.labels[b] if n else UNDETERMINED for b, n in zip(best.tolist(), counts.tolist(), strict=True)]
        return names, np.where(counts > 0, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0)


def train_field(texts: list[str], labels: list[str], *, rounds: int = 30, rate: float = 0.5, seed: int = 7) -> LanguageField:
    """Fit weights and transitions by gradient steps on the likelihood of the word labels.

    Every word of a labelled text carries the text's language. A third of the training
    chains join two texts, so the field also learns what a switch of language looks like.
    """
    names = sorted(set(labels))
    index = {name: i for i, name in enumerate(names)}
    random = np.random.default_rng(seed)
    words = [split_words(text) for text in texts]
    seen: dict[str, np.ndarray] = {}
    for own, label in zip(words, labels, strict=True):
        for word in own:
            seen.setdefault(word, np.zeros(len(names)))[index[label]] += 1
    common = sorted(seen, key=lambda w: (-seen[w].sum(), w))[:LEXICON_WORDS]
    lexicon = {w: int(seen[w].argmax()) for w in common if seen[w].max() > 0.8 * seen[w].sum()}

    chains = []
    for own, label in zip(words, labels, strict=True):
        chains += [(own[i : i + CHAIN_WORDS], [index[label]] * CHAIN_WORDS) for i in range(0, len(own), CHAIN_WORDS)]
    order = random.permutation(len(chains))
    for a, b in zip(order[: len(order) // 3], order[::-1], strict=False):
        cut = int(random.integers(4, CHAIN_WORDS - 4))
        left, right = chains[a], chains[b]
        kept = min(cut, len(left[0]))
        joined = (left[0][:kept] + right[0])[:CHAIN_WORDS]
        chains[a] = (joined, (left[1][:kept] + right[1])[:CHAIN_WORDS])

    vocabulary = {word: i for i, word in enumerate(sorted(seen))}
    listed = list(vocabulary)
    of_word, of_feature = [], []
    for places in by_length(listed):
        ids, present = word_features([listed[i] for i in places], lexicon)
        of_word.append(np.repeat(places, present.sum(axis=1)))
        of_feature.append(ids[present])
    word_at, feature_at = np.concatenate(of_word), np.concatenate(of_feature)
    lengths = np.array([len(own) for own, _ in chains])
    rows, truth = np.zeros((len(chains), CHAIN_WORDS), np.int64), np.zeros((len(chains), CHAIN_WORDS), np.int64)
    for i, (own, own_labels) in enumerate(chains):
        rows[i, : len(own)] = [vocabulary[w] for w in own]
        truth[i, : len(own)] = own_labels[: len(own)]
    inside = np.arange(CHAIN_WORDS) < lengths[:, None]
    gold = np.eye(len(names))[truth] * inside[:, :, None]
    follows = inside[:, 1:]
    moves = np.einsum("ntk,ntl->kl", gold[:, :-1] * follows[:, :, None], gold[:, 1:])

    def summed(values: Callable[[int], np.ndarray], at: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(at, values(k), size) for k in range(len(names))], axis=1)

    weights, transitions = np.zeros((FEATURES, len(names))), np.zeros((len(names), len(names)))
    squares, move_squares = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    for _ in range(rounds):
        emissions = summed(lambda k: weights[feature_at, k], word_at, len(listed))
        scores = np.where(inside[:, :, None], emissions[rows], 0.0)
        shares, expected = marginals(scores, transitions, lengths)
        error = (gold - shares) * inside[:, :, None]
        by_word = summed(lambda k: error[:, :, k].ravel(), rows.ravel(), len(listed))
        step = summed(lambda k: by_word[word_at, k], feature_at, FEATURES)
        step = step / max(1, inside.sum()) - 1e-7 * weights
        squares += step**2
        weights += rate * step / np.sqrt(squares)
        move_step = (moves - expected) / max(1, inside.sum()) - 1e-4 * transitions
        move_squares += move_step**2
        transitions += rate * move_step / np.sqrt(move_squares)
    return LanguageField(names, lexicon, weights.astype(np.float32), transitions)


def predict_languages(
    docs: DataFrame,
    model: LanguageField | None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``lang_pred`` and ``score`` of every whole text.

    A NULL text, one without letters, and any text when there is no model, gives ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str]) -> dict[str, object]:
        drop_kept()
        if shared.value is None:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        names, scores = shared.value.predict(texts)
        return {"lang_pred": names, "score": scores.astype(np.float64)}

    # A word takes some hundred bytes while its text is labelled, so the slices are small.
    columns = {"id_column": id_column, "text_column": text_column}
    return map_texts(docs, work, "lang_pred string, score double", slice_bytes=SLICE_BYTES, **columns)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def fit_on_documents(docs: DataFrame, *, sample_rows: int = 300, sample_chars: int = 2000) -> LanguageField | None:
    """Train on about ``sample_rows`` labelled documents of each language, up to ``sample_chars`` of each."""
    labelled = docs.select("doc_id", "text", "lang").filter(
        F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    sample, found = hashed_sample(labelled, F.col("doc_id"), F.col("lang"), sample_rows)
    if not found:
        return None
    rows = sample.select("lang", F.substring("text", 1, sample_chars).alias("text"), "doc_id").collect()
    rows = sorted((r.doc_id, r.lang, r.text) for r in rows if split_words(r.text))
    return train_field([r[2] for r in rows], [r[1] for r in rows]) if rows else None


def least_scores(docs: DataFrame, model: LanguageField) -> dict[int, float]:
    """The lowest score of labelled texts that training never saw, by number of words.

    All such texts are scored. Only those whose label is found count: the others don't
    read like their language. Short texts score lower, so the first 1, 4, 16, 64 and 256
    words are scored apart. A number of words with fewer than a hundred such texts has no
    lowest score.
    """
    labelled = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull() & held_out(F.col("doc_id")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str]) -> dict[str, object]:
        drop_kept()
        words, columns = [split_words(text) for text in texts], {}
        for n in SCORED_WORDS:
            names, scores = shared.value.predict([" ".join(own[:n]) if len(own) >= n else "" for own in words])
            columns |= {f"lang_{n}": names, f"score_{n}": scores.astype(np.float64)}
        return columns

    schema = ", ".join(f"lang_{n} string, score_{n} double" for n in SCORED_WORDS)
    scored = map_texts(labelled, work, schema, id_column="lang", slice_bytes=SLICE_BYTES)
    right = {n: F.when(F.col(f"lang_{n}") == F.col("lang"), F.col(f"score_{n}")) for n in SCORED_WORDS}
    found = scored.agg(*(f(right[n]).alias(f"{name}_{n}") for n in SCORED_WORDS for name, f in (("n", F.count), ("least", F.min)))).first()
    return {n: found[f"least_{n}"] for n in SCORED_WORDS if found[f"n_{n}"] >= LEAST_SCORED}


def keep_language_texts(docs: DataFrame) -> DataFrame:
    """The documents that read like a language: ``doc``, a struct of all columns, and ``lang_pred``.

    A text needs a letter, and a score no lower than labelled texts of its length have.
    Without labels to learn from, a letter is enough and ``lang_pred`` is NULL.
    """
    doc = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]).alias("doc")
    model = fit_on_documents(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(doc, F.lit(None).cast("string").alias("lang_pred"))
    words, least = F.regexp_count("doc.text", F.lit(r"\p{L}{1,256}")), F.lit(0.0)
    for n, score in sorted(least_scores(docs, model).items()):
        least = F.when(words >= n, F.lit(score)).otherwise(least)
    found = predict_languages(docs.select(doc), model, id_column="doc", text_column="doc.text")
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("doc", "lang_pred")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the documents held out of training marked."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict_languages(docs, fit_on_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

"""Quality rules: repetition counts, and line labels from a linear-chain conditional random field.

Counts over words and lines reject texts that are too short or mostly
repeated. For the others, Viterbi decoding marks every line as content or
boilerplate, and a document stays if enough of its words are in content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import annotate, labelled_texts, sigmoid, window_hashes

BLANK = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
SMALL, CAPITAL, DIGIT, SYMBOL, MARK, SPACE = range(6)
KINDS = np.full(256, SMALL, np.uint8)
for _kind, _bytes in ((CAPITAL, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (DIGIT, b"0123456789"), (SYMBOL, SYMBOLS + b"!=_~^@{}[]\\/+`"),
                      (MARK, b".,;:?'\"()-"), (SPACE, BLANK)):
    KINDS[list(_bytes)] = _kind
FEATURES = 8
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "content_words long, base_failed boolean, kept boolean")


@dataclass
class TextCounts:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    lines: np.ndarray  # features, one row per line that has a word
    words: np.ndarray  # number of words of those lines


def repeated_words(hashes: np.ndarray, width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    windows = window_hashes(hashes, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(hashes) + 1, np.int64)
    hit = np.zeros(len(windows), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    at = np.flatnonzero(hit)
    starts[at] += 1
    starts[at + width] -= 1
    return int((np.cumsum(starts) > 0).sum())


def measure(text: str) -> TextCounts:
    """Counts over the whole text and features of its lines."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return TextCounts(0, 0, 0, 0, 0, np.empty((0, FEATURES)), np.empty(0, np.int64))
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    raw = np.frombuffer(data, np.uint8)
    kinds = KINDS[raw]
    line_of = np.zeros(len(raw), np.int64)
    np.cumsum(raw[:-1] == 10, out=line_of[1:])
    n_lines = int(line_of[-1]) + 1
    counts = np.bincount(line_of * 6 + kinds, minlength=n_lines * 6).reshape(n_lines, 6)
    solid = kinds != SPACE
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    word_line = line_of[begins]
    per_line = np.bincount(word_line, minlength=n_lines)
    echoes = np.bincount(word_line[1:][hashes[1:] == hashes[:-1]], minlength=n_lines)
    seen: set[bytes] = set()
    again = np.zeros(n_lines)
    for i, line in enumerate(data.split(b"\n")[:n_lines]):
        if per_line[i]:
            again[i] = line in seen
            seen.add(line)
    used = np.flatnonzero(per_line)
    c, n = counts[used], np.maximum(1, per_line[used])
    letters = np.maximum(1, c[:, SMALL] + c[:, CAPITAL])
    features = np.column_stack([np.ones(len(used)), c[:, CAPITAL] / letters, np.minimum(1, c[:, SYMBOL] / n),
                                np.minimum(1, c[:, DIGIT] / n), np.minimum(1, c[:, MARK] / n), echoes[used] / n, again[used], n < 3])
    n_blank = len(data) - len(data.translate(None, BLANK))
    return TextCounts(len(words), len(text) - n_blank, len(data) - len(data.translate(None, SYMBOLS)), int(again.sum()),
                      repeated_words(hashes), features, per_line[used])


@dataclass
class LineModel:
    """Weights of the features for the label "content", and scores of going from one label to the next."""

    weights: np.ndarray
    moves: np.ndarray

    def label(self, lines: np.ndarray) -> np.ndarray:
        """The most likely labels (1 content, 0 boilerplate) of a text's lines, by Viterbi decoding."""
        gains = (lines @ self.weights).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        s0, s1, back = 0.0, 0.0, []
        for t, gain in enumerate(gains):
            if t:
                from0, from1 = s1 + m10 > s0 + m00, s1 + m11 >= s0 + m01
                back.append((from0, from1))
                s0, s1 = (s1 + m10 if from0 else s0 + m00), (s1 + m11 if from1 else s0 + m01)
            s1 += gain
        labels = np.empty(len(gains), np.int64)
        state = int(s1 >= s0)
        for t in range(len(gains) - 1, -1, -1):
            labels[t] = state
            if t:
                state = int(back[t - 1][state])
        return labels


def fit(texts: list[str], good: np.ndarray, weights: np.ndarray, longest: int = 60, rounds: int = 100) -> LineModel:
    """Learn line labels from document labels.

    A logistic regression that gives each line its document's label first
    tells which lines of bad documents look like content. The random field is
    then fitted to those line labels by gradient ascent on its likelihood. Texts of
    more than ``longest`` lines are learned in pieces, which share the text's weight.
    Without documents of both classes every line is content.
    """
    if len(set(good)) < 2:
        return LineModel(np.r_[1.0, np.zeros(FEATURES - 1)], np.zeros((2, 2)))
    found = [(lines[i:i + longest], g, w * len(lines[i:i + longest]) / len(lines))
             for lines, g, w in ((measure(t).lines, g, w) for t, g, w in zip(texts, good, weights)) for i in range(0, len(lines), longest)]
    n, steps = len(found), max(len(x[0]) for x in found)
    x, on = np.zeros((n, steps, FEATURES)), np.zeros((n, steps))
    for i, (lines, _, _) in enumerate(found):
        x[i, :len(lines)], on[i, :len(lines)] = lines, 1
    g, share = np.array([f[1] for f in found]), np.array([f[2] for f in found])
    part = on * (share / on.sum(1))[:, None]
    w = np.zeros(FEATURES)
    for _ in range(rounds):
        p = sigmoid(x @ w)
        curve = np.einsum("nti,ntj,nt->ij", x, x, part * p * (1 - p)) + 0.01 * np.eye(FEATURES)
        step = np.linalg.solve(curve, np.einsum("nti,nt->i", x, part * (g[:, None] - p)) - 0.01 * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    y = np.where(g[:, None] == 1, 1, (x @ w > 0).astype(int)) * on.astype(int)
    moves = np.zeros((2, 2))
    both = on[:, 1:] * on[:, :-1]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & (both == 1)).sum() for b in (0, 1)] for a in (0, 1)], float)
    for _ in range(rounds):
        p1, pairs = marginals(x @ w, moves, on)
        w += 0.5 * (np.einsum("nti,nt->i", x, on * (y - p1)) / n - 0.01 * w)
        moves += 0.5 * ((seen - pairs) / n - 0.01 * moves)
    return LineModel(w, moves)


def marginals(gain: np.ndarray, moves: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By forward-backward: the chance of "content" per line, and expected counts of label pairs over all texts."""
    n, steps = gain.shape
    local = np.stack([np.zeros_like(gain), gain], 2)
    forth, back = np.zeros((n, steps, 2)), np.zeros((n, steps, 2))
    forth[:, 0] = local[:, 0]
    for t in range(1, steps):
        forth[:, t] = np.logaddexp(forth[:, t - 1, :1] + moves[0], forth[:, t - 1, 1:] + moves[1]) + local[:, t]
    for t in range(steps - 2, -1, -1):
        ahead = local[:, t + 1] + back[:, t + 1]
        step = np.logaddexp(moves[:, 0] + ahead[:, :1], moves[:, 1] + ahead[:, 1:])
        back[:, t] = np.where(on[:, t + 1:t + 2] == 1, step, 0)
    whole = forth + back
    p1 = sigmoid(whole[:, :, 1] - whole[:, :, 0]) * on
    joint = forth[:, :-1, :, None] + moves + (local[:, 1:] + back[:, 1:])[:, :, None, :]
    joint -= joint.max((2, 3), keepdims=True)
    joint = np.exp(joint)
    joint /= joint.sum((2, 3), keepdims=True)
    return p1, (joint * (on[:, 1:] * on[:, :-1])[:, :, None, None]).sum((0, 1))


def apply_rules(docs: DataFrame, labels: DataFrame, per_class: int = 500, least_words: int = 20, most_repeated: int = 30,
                least_content: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``rules``: the counts, and whether the document stays.

    A document fails below ``least_words`` words, with more than
    ``most_repeated`` percent of its words in repeated windows of eight, or
    with a smaller share than ``least_content`` of its words on content lines.
    The line model learns from at most ``per_class`` documents of each value
    of ``labels.quality``. Null and empty texts have no words and fail. An
    empty table gives no rows.
    """
    model = fit(*labelled_texts(docs, labels, "quality", None, per_class))

    def judge(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {c.split()[0]: [] for c in SCHEMA.split(", ")}
        for text in texts:
            m = measure(text)
            content = int(m.words[model.label(m.lines) == 1].sum())
            failed = m.n_words < least_words or 100 * m.n_repeat_words > most_repeated * m.n_words
            row = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, content, failed,
                   not failed and content >= least_content * m.n_words)
            for values, value in zip(out.values(), row):
                values.append(value)
        return out

    return annotate(docs, "rules", SCHEMA, judge, keep)


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass all rules, columns unchanged."""
    judged = apply_rules(docs, labels, **options)
    return judged.filter(F.col(judged.columns[-1])["kept"]).select(docs.columns)

"""Secret scanning: fixed rules, and a character convolutional network for what they miss.

The rules find assignments to names such as ``password``, cloud access keys
and long hexadecimal strings. Every other long string, or one that they cover
only in part, is a candidate, which the network judges together with the
characters around it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import annotate, sigmoid

# The fixed rules, in the order in which spans of equal start are listed.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = [*RULES, "model"]
NAMES = ("password", "passwd", "secret", "token", "api")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

BEFORE, INSIDE, AFTER = 20, 40, 10
WIDTH, FILTERS = 5, 24
# Common parts of English, German, French and Spanish words, which make up long ordinary ones.
PARTS = """the ra ti on er al en is mo que ber st and ing tion ment ness able ible less ful ly ed es re un in im dis inter trans over under
con com pro pre sub super per ex de at or as it to of for with this that have not all out ough ight ph ch sh th wh ck tr str pl cl fr gr br dr bl
ence ance ity ive ous ical ology graph meter scope port form struct ject spect duct vert press tract scrib ship hood ward wise work house land
sch ung heit keit lich isch zu ver be ge ein auf aus ab an nach vor bei durch gegen zwischen arbeit recht schrift zeit tag haus pfl pfand zw
und der die das ist von mit dem den nicht sich auch schaft bar sam los voll tum chen lein eit ach wirt kraft werk bund stadt spiel sprach
le la les des du ne est pas pour dans sur par plus eau eux aux oir eur euse ette elle ais ait ent ont aire ique isme iste oup ieu oui tre vre
el los las una por con para como mas pero cion dad mente ado ido ando iendo ero era oso osa illo illa ar er ir amos emos aba ez az qui gue""".split()
# Signs of the candidate and of its surroundings have codes of their own; 0 is "nothing there".
LETTERS = "abcdefghijklmnopqrstuvwxyz"
MARKS = "0+/_.=-\"':@ <>"
SIGNS = LETTERS + LETTERS.upper() + MARKS
CODES = 2 * (len(SIGNS) + 1) + 1


def _codes() -> np.ndarray:
    table = np.full(129, len(SIGNS) + 1, np.uint8)
    for i, c in enumerate(SIGNS):
        table[ord(c)] = i + 1
    table[ord("0"):ord("9") + 1] = table[ord("0")]
    return table


TABLE = _codes()


def windows(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Code windows for candidates in order of place, and the row where those of each candidate begin.

    There is one window per ``INSIDE`` characters of a candidate, each with the text around.
    """
    first = max(0, spans[0][0] - BEFORE)
    chars = np.frombuffer(text[first:spans[-1][1] + AFTER].encode("utf-32-le", "surrogatepass"), "<u4")
    codes = TABLE[np.minimum(chars, 128)]
    starts, ends = np.array(spans).T - first
    counts = -((starts - ends) // INSIDE)
    begins = np.cumsum(counts) - counts
    at = np.repeat(starts, counts) + INSIDE * (np.arange(counts.sum()) - np.repeat(begins, counts))
    upto = np.minimum(at + INSIDE, np.repeat(ends, counts))
    place = np.hstack([at[:, None] + np.arange(-BEFORE, INSIDE), upto[:, None] + np.arange(AFTER)])
    there = (place >= 0) & (place < len(codes))
    there[:, BEFORE:BEFORE + INSIDE] &= place[:, BEFORE:BEFORE + INSIDE] < upto[:, None]
    rows = codes[np.clip(place, 0, len(codes) - 1)]
    rows[:, :BEFORE] += CODES // 2
    rows[:, BEFORE + INSIDE:] += CODES // 2
    return np.where(there, rows, 0), begins


def encode(text: str, start: int, end: int) -> np.ndarray:
    """The code windows of one candidate."""
    return windows(text, [(start, end)])[0]


@dataclass
class CharNetwork:
    """One convolution over characters, the strongest answer of each filter, and a logistic unit."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def sums(self, codes: np.ndarray) -> np.ndarray:
        steps = codes.shape[1] - WIDTH + 1
        return sum(self.filters[k][codes[:, k:k + steps]] for k in range(WIDTH)) + self.bias

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = self.sums(codes)
        best = sums.argmax(1)
        return best, np.maximum(0, np.take_along_axis(sums, best[:, None], 1)[:, 0])

    def scores(self, codes: np.ndarray) -> np.ndarray:
        top = np.concatenate([self.sums(codes[i:i + 256]).max(1) for i in range(0, len(codes), 256)])
        return sigmoid((np.maximum(0, top) @ self.out[:-1] + self.out[-1]) / self.temperature)


def example_findings(count: int = 6000, seed: int = 3) -> list[tuple[str, int, int, int]]:
    """Made-up labelled findings (text, start, end, label) that the network learns from.

    Secrets are random strings in the alphabets of common key formats, some
    without digits, after the words that introduce them. The others are what
    looks alike: long ordinary words, mail and web addresses, file names,
    versions, dates, numbered names.
    """
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    word = lambda: "".join(pick(PARTS) for _ in range(rng.integers(1, 4)))
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    long = lambda: "".join(pick(PARTS) for _ in range(rng.integers(4, 9)))
    alphabets = (LETTERS, LETTERS + LETTERS.upper(), LETTERS.upper(), LETTERS + "0123456789", LETTERS + LETTERS.upper() + "0123456789", LETTERS + LETTERS.upper() + "0123456789+/",
                 LETTERS.upper() + "0123456789", LETTERS + LETTERS.upper() + "0123456789-_")
    starts = ("", "", "ghp_", "sk-", "xoxb-", "key-", "AIza", "glpat-")
    leads = ("key ", "auth: ", "Bearer ", "pwd=", "credential \"", "private_key = '", "access ", "login ", "", "")
    plain = (lambda: f"{word()}{digits(2)}.example.com", lambda: f"www.{word()}{digits(1)}.org/{word()}/{word()}", lambda: f"{word()}_{word()}_{digits(4)}.txt",
             lambda: f"{word()}-{word()}-{digits(2)}-{word()}", lambda: f"/usr/lib/{word()}{digits(1)}/{word()}", lambda: f"v{digits(1)}.{digits(2)}.{digits(1)}-{word()}.{digits(3)}",
             lambda: f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}", lambda: f"{word().title()}{word().title()}{word().title()}{digits(2)}", lambda: f"{word()}.{word()}.{word()}{digits(2)}",
             lambda: f"{long()}{pick(('', '', '.'))}", lambda: long(), lambda: long().title(), lambda: long().upper(), lambda: f"{word()}-{word()}-{word()}", lambda: f"{word()}/{word()}_{word()}",
             lambda: digits(16), lambda: pick("-=_.") * int(rng.integers(12, 60)))
    found = []
    for i in range(count):
        label = i % 2
        if label:
            letters = pick(alphabets)
            body = pick(starts) + "".join(letters[j] for j in rng.integers(0, len(letters), rng.integers(16, 44)))
        else:
            body = pick(plain)()
            body += "" if len(body) >= 12 else "." + word() + word() + word()
        before = " ".join(word() for _ in range(4)) + " " + (pick(leads) if label or rng.random() < 0.2 else pick(("", "", "at ", "see ", "<", "mail@")))
        found.append((f"{before}{body} {word()} {word()}", len(before), len(before) + len(body), label))
    return found


def fit(findings: list[tuple[str, int, int, int]], least_recall: float = 0.98, epochs: int = 12, seed: int = 7) -> CharNetwork:
    """Train on four fifths of the findings; the rest set temperature and threshold.

    The threshold is the highest, up to a half, that still finds ``least_recall`` of the
    secrets held back. Findings of one class only give a network that finds nothing.
    """
    rng = np.random.default_rng(seed)
    windows = [(row, label) for text, start, end, label in findings for row in encode(text, start, end)]
    y = np.array([w[1] for w in windows], np.float64)
    net = CharNetwork(rng.normal(0, 0.1, (WIDTH, CODES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.r_[rng.normal(0, 0.3, FILTERS), 0.0])
    if len(set(y)) < 2:
        net.threshold = 2.0
        return net
    x = np.array([w[0] for w in windows])
    held = np.arange(len(y)) % 10 >= 8
    train = np.flatnonzero(~held)
    params = [net.filters, net.bias, net.out]
    first, second, t = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            t += 1
            best, top = net.respond(x[part])
            error = (sigmoid(top @ net.out[:-1] + net.out[-1]) - y[part]) / len(part)
            back = np.outer(error, net.out[:-1]) * (top > 0)
            slopes = [np.zeros_like(net.filters), back.sum(0), np.r_[top.T @ error, error.sum()]]
            for k in range(WIDTH):
                code = np.take_along_axis(x[part], best + k, 1)
                np.add.at(slopes[0][k], (code, np.arange(FILTERS)[None, :]), back)
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    raw = net.respond(x[held])[1] @ net.out[:-1] + net.out[-1]
    grid = np.geomspace(0.5, 8, 40)
    net.temperature = float(grid[int(np.argmin([np.logaddexp(0, np.where(y[held] == 1, -raw, raw) / g).sum() for g in grid]))])
    secrets = np.sort(net.scores(x[held])[y[held] == 1])
    net.threshold = min(0.5, float(secrets[int((1 - least_recall) * len(secrets))]))
    return net


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed rules: per kind leftmost and not overlapping, too short matches dropped."""
    found = []
    lower = text.lower()
    for kind, (pattern, group, least) in RULES.items():
        if (kind == "assign" and not any(n in lower for n in NAMES)) or (kind == "access" and "AKIA" not in text):
            continue
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def joined(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """What the spans cover, as stretches in order that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def scan(text: str, net: CharNetwork) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of a text in code points, end exclusive, by start and then by kind.

    The network judges every candidate that the rules do not cover from end to
    end, and judges it whole: a rule may have found only a harmless part of it.
    """
    found = rule_spans(text)
    others, ruled, at = [], joined(found), 0
    for start, end in (m.span() for m in CANDIDATE.finditer(text)):
        while at < len(ruled) and ruled[at][1] <= start:
            at += 1
        if at == len(ruled) or ruled[at][0] > start or ruled[at][1] < end:
            others.append((start, end))
    for at in range(0, len(others), 256):
        codes, begins = windows(text, others[at:at + 256])
        best = np.maximum.reduceat(net.scores(codes), begins)
        found += [(a, b, "model") for (a, b), s in zip(others[at:], best) if s >= net.threshold]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(docs: DataFrame, findings: list[tuple[str, int, int, int]] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with an array column ``secrets`` of all spans (start, end, kind).

    ``findings`` are labelled examples for the network, made up by rule if not
    given. Null and empty texts have no spans. An empty table gives no rows.
    """
    net = fit(example_findings() if findings is None else findings)

    def search(texts: list[str]) -> dict[str, list]:
        spans = [scan(t, net) for t in texts]
        return {"starts": [[s[0] for s in x] for x in spans], "ends": [[s[1] for s in x] for x in spans], "kinds": [[s[2] for s in x] for x in spans]}

    found = annotate(docs, "secrets", "starts array<long>, ends array<long>, kinds array<string>", search, keep)
    name = found.columns[-1]
    spans = F.arrays_zip(*(f"{name}.{part}" for part in ("starts", "ends", "kinds"))).cast("array<struct<start:bigint,end:bigint,kind:string>>")
    return found.withColumn(name, spans)

"""Personal data in texts: fixed patterns, and a character tagger for what runs together or is written loosely.

The tagger is a bidirectional LSTM under a conditional random field, trained in
numpy on spans that the patterns label, as they are and written loosely. It reads whole texts.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.storage import text_blocks

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never starts inside a run of digits, so saying so keeps long runs cheap and changes nothing.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
LOOSE_EMAIL = re.compile(
    r"[^\s@]+\s?(?:@|[(\[]?\bat\b[)\]]?)\s?[\w-]+(?:(?:\.|\s?[(\[]?\bdot\b[)\]]?\s?)[\w-]+)+", re.IGNORECASE
)
DATES = re.compile(
    r"(?:1[0-9]|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:1[0-9]|20)[0-9]{2}"
    r"|(?:1[0-9]|20)[0-9]{2} ?[/-] ?(?:1[0-9]|20)[0-9]{2}"
)


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = _digits(found)
    return 16 <= len(digits) <= 19 and _passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the fixed patterns find, by kind and place; offsets count characters."""
    found = list(_emails(text))
    if MARK.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _checked(text: str, span: Span) -> Span | None:
    """A span that the tagger is sure of, an email with its exact bounds; None if it can't be of its kind, however written."""
    kind, start, end = span
    found = text[start:end]
    if kind == "email":
        near = max(start - 40, 0)  # the tagger may miss the first or last letters
        emails = (m.span() for m in LOOSE_EMAIL.finditer(text[near : end + 40]))
        return next(((kind, near + a, near + b) for a, b in emails if near + a < end and near + b > start), None)
    return span if _is_plausible(kind, found) else None


def _is_plausible(kind: str, found: str) -> bool:
    numbers = re.findall("[0-9]+", found)
    if kind == "ip":
        return len(numbers) == 4 and _is_ip(".".join(numbers))
    if kind == "card":
        return _is_card(found)
    return re.fullmatch(r"[+(]*[0-9][ ()./0-9-]+[0-9]", found) is not None and 8 <= len(_digits(found)) <= 15 and not DATES.fullmatch(found)


# The tagger. Tag 0 is outside; then each kind has one tag for its first character and one for the others.
TAGS = 1 + 2 * len(KINDS)
#: Characters that the tagger tells apart, among them the letters of "at" and "dot", small or not;
#: others count as digit, capital, small letter, space or the rest.
SIGNS = "@.-+()_%:/,=\"'#\n[]atdo"
CLASSES = len(SIGNS) + 5
WINDOW = 1024
OVERLAP = 96
SURE = 0.5  # probability from which a tagged span counts
EXAMPLE = 50  # characters from which a labelled span is too long to learn from


def _class_table() -> np.ndarray:
    table = np.full(0x250, CLASSES - 3, np.uint8)  # letters beyond ASCII are small letters
    table[:192] = CLASSES - 1
    table[[ord("0") + i for i in range(10)]] = CLASSES - 5
    table[65:91] = CLASSES - 4
    table[97:123] = CLASSES - 3
    table[32] = CLASSES - 2
    for change in (str.upper, str.lower):
        table[[ord(change(c)) for c in SIGNS]] = np.arange(len(SIGNS))
    return table


_TABLE = _class_table()


def _classes(text: str) -> np.ndarray:
    return _TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), len(_TABLE) - 1)]


def _allowed() -> np.ndarray:
    """Which tag may follow which: the inner part of a span only its own beginning or inner part."""
    allowed = np.ones((TAGS, TAGS), bool)
    for inner in range(2, TAGS, 2):
        allowed[:, inner] = False
        allowed[[inner - 1, inner], inner] = True
    return allowed


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


# Tables of both curves from -8 to 8, beyond which they hardly change.
CURVE_SCALE = np.float32(1024)
CURVE_MIDDLE = np.float32(8 * 1024)
_PLACES = (np.arange(16 * 1024, dtype=np.float32) + np.float32(0.5) - CURVE_MIDDLE) / CURVE_SCALE
_SIGMOID, _TANH = _sigmoid(_PLACES), np.tanh(_PLACES)


def _marginals(own: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of every tag for each character, and the weights from before and from behind it."""
    ahead, behind = np.empty_like(own), np.ones_like(own)
    ahead[0] = own[0] / own[0].sum(1, keepdims=True)
    for i in range(1, len(own)):
        ahead[i] = (ahead[i - 1] @ follow) * own[i]
        ahead[i] /= ahead[i].sum(1, keepdims=True)
    for i in range(len(own) - 2, -1, -1):
        behind[i] = (behind[i + 1] * own[i + 1]) @ follow.T
        behind[i] /= behind[i].sum(1, keepdims=True)
    found = ahead * behind
    return found / found.sum(2, keepdims=True), ahead, behind


class Tagger:
    """Character-level bidirectional LSTM with conditional-random-field transitions."""

    def __init__(self, units: int = 16, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.units = units
        self.p = {"out": rng.normal(0, 0.2, (2 * units, TAGS)), "bias": np.zeros(TAGS), "next": np.zeros((TAGS, TAGS))}
        for side in "lr":
            self.p[f"{side}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * units))
            self.p[f"{side}_state"] = rng.normal(0, 0.2, (units, 4 * units))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, classes: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States after each character; ``classes`` has a row for each step. ``keep`` collects what training needs."""
        inputs, recurrent, n = self.p[f"{side}_in"], self.p[f"{side}_state"], self.units
        state = cell = np.zeros((classes.shape[1], n), np.float32)
        states = np.empty((*classes.shape, n), np.float32)
        for step, row in enumerate(classes):
            total = inputs[row] + state @ recurrent
            gates = _sigmoid(total[:, : 3 * n])  # let in, hold, let out
            new = np.tanh(total[:, 3 * n :])
            before, held = state, cell
            cell = gates[:, n : 2 * n] * held + gates[:, :n] * new
            shown = np.tanh(cell)
            state = gates[:, 2 * n :] * shown
            states[step] = state
            if keep is not None:
                keep.append((row, before, held, gates, new, shown))
        return states

    def emissions(self, classes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Weight of every tag for each character; steps first, then windows."""
        left, right = ([], []) if keep is not None else (None, None)
        both = np.concatenate([self._read(classes, "l", left), self._read(classes[::-1], "r", right)[::-1]], axis=2)
        if keep is not None:
            keep.update(l=left, r=right, both=both)
        return both @ self.p["out"] + self.p["bias"]

    def transitions(self) -> np.ndarray:
        return np.where(_allowed(), self.p["next"], -30.0).astype(np.float32)

    def slopes(self, classes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-likelihood of ``tags``."""
        keep: dict = {}
        own = np.exp(np.clip(self.emissions(classes, keep), -30, 30).astype(np.float64))
        follow = np.exp(self.transitions().astype(np.float64))
        steps, windows = classes.shape
        found, ahead, behind = _marginals(own, follow)
        truth = np.eye(TAGS)[tags]
        after = (behind * own)[1:]
        after /= ((ahead[:-1] @ follow) * after).sum(2, keepdims=True)
        expected = follow * np.einsum("swa,swb->ab", ahead[:-1], after, optimize=True)
        seen = np.einsum("swa,swb->ab", truth[:-1], truth[1:], optimize=True)
        error = ((truth - found) / windows).astype(np.float32)
        slopes = {
            "next": np.where(_allowed(), (seen - expected) / windows, 0.0),
            "out": np.einsum("swu,swt->ut", keep["both"], error, optimize=True),
            "bias": error.sum((0, 1)),
        }
        back = error @ self.p["out"].T
        n = self.units
        for side, part in (("l", back[:, :, :n]), ("r", back[::-1, :, n:])):
            totals = np.empty((steps, windows, 4 * n), np.float32)
            d_state = d_cell = np.zeros((windows, n), np.float32)
            for step in range(steps - 1, -1, -1):
                _, _, held, gates, new, shown = keep[side][step]
                let_in, hold, let_out = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
                d_state = d_state + part[step]
                d_cell = d_cell + d_state * let_out * (1 - shown**2)
                d_gates = np.concatenate([d_cell * new, d_cell * held, d_state * shown], axis=1) * gates * (1 - gates)
                totals[step, :, : 3 * n] = d_gates
                totals[step, :, 3 * n :] = d_cell * let_in * (1 - new**2)
                d_state, d_cell = totals[step] @ self.p[f"{side}_state"].T, d_cell * hold
            rows, states = (np.concatenate([k[i] for k in keep[side]]) for i in (0, 1))
            totals = totals.reshape(-1, 4 * n)
            slopes[f"{side}_in"] = np.eye(CLASSES, dtype=np.float32)[rows].T @ totals
            slopes[f"{side}_state"] = states.T @ totals
        return slopes

    def fit(self, classes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 32, seed: int = 5) -> None:
        """Adam on shuffled batches; ``classes`` and ``tags`` have a column for each window."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        time = 0
        for epoch in range(epochs):
            order = rng.permutation(classes.shape[1])
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                time += 1
                for k, slope in self.slopes(classes[:, chosen], tags[:, chosen]).items():
                    slope = np.clip(slope, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope**2
                    rate = 0.03 * (1 - epoch / epochs) * (1 - 0.99**time) ** 0.5 / (1 - 0.9**time)
                    self.p[k] = (self.p[k] + rate * mean[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)

    def _fill_states(self, classes: np.ndarray, side: str, states: np.ndarray) -> None:
        """As ``_read``, faster, into ``states``: steps first, then units, then windows, and curves looked up in tables.

        The weights are scaled so that a sum is already a place in the tables, which are
        exact to 0.0005.
        """
        n, (steps, windows) = self.units, classes.shape
        weights = np.concatenate([self.p[f"{side}_state"], self.p[f"{side}_in"]]) * CURVE_SCALE
        weights[n:] += CURVE_MIDDLE  # exactly one class is added to each sum
        weights = np.ascontiguousarray(weights.T)
        known = np.zeros((n + CLASSES, windows), np.float32)  # the state, then a 1 for the character's class
        cell, shown = (np.zeros((n, windows), np.float32) for _ in range(2))
        total = np.empty((4 * n, windows), np.float32)
        at, cell_at = np.empty(total.shape, np.intp), np.empty(cell.shape, np.intp)
        gates, new = total[: 3 * n], total[3 * n :]
        place = (n + classes.astype(np.intp)) * windows + np.arange(windows)
        flat = known.reshape(-1)
        for step in range(steps) if side == "l" else range(steps - 1, -1, -1):
            flat[place[step]] = 1
            np.matmul(weights, known, out=total)
            flat[place[step]] = 0
            np.copyto(at, total, casting="unsafe")
            _SIGMOID.take(at[: 3 * n], out=gates, mode="clip")
            _TANH.take(at[3 * n :], out=new, mode="clip")
            cell *= gates[n : 2 * n]
            cell += np.multiply(gates[:n], new, out=shown)
            np.multiply(cell, CURVE_SCALE, out=shown)
            shown += CURVE_MIDDLE
            np.copyto(cell_at, shown, casting="unsafe")
            _TANH.take(cell_at, out=shown, mode="clip")
            known[:n] = np.multiply(gates[2 * n :], shown, out=states[step])

    @staticmethod
    def _most_added(own: np.ndarray, follow: np.ndarray) -> np.ndarray:
        """The most that any single span could add to each window's score without spans.

        Below 0, no set of spans can win, and the search for the likeliest tags can be spared. A step from
        one span straight into the next counts as leaving and entering.
        """
        begin, inner = np.arange(1, TAGS, 2), np.arange(2, TAGS, 2)
        enter = (follow[:, begin] - follow[:, :1]).max(0)[:, None]
        stay = np.maximum(follow[begin, inner], follow[inner, inner])[:, None] - follow[0, 0]
        leave = np.maximum(follow[begin, 0], follow[inner, 0])[:, None] - follow[0, 0]
        first = own[:, begin] - own[:, :1] + enter
        first[0] -= np.minimum(enter, 0)  # the text's edges are free
        inside = np.cumsum(own[:, inner] - own[:, :1] + stay, axis=0)
        best = inside + np.maximum.accumulate(first - inside, axis=0) + leave
        best[-1] -= np.minimum(leave, 0)
        return best.max((0, 1))

    def promising(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which windows may hold a span, and their weights of every tag: steps first, then tags, then windows."""
        states = np.empty((len(classes), 2 * self.units, classes.shape[1]), np.float32)
        self._fill_states(classes, "l", states[:, : self.units])
        self._fill_states(classes, "r", states[:, self.units :])
        own = np.ascontiguousarray(self.p["out"].T) @ states
        own += self.p["bias"][:, None]
        some = np.flatnonzero(self._most_added(own, self.transitions()) >= -0.1)
        return some, own[:, :, some]

    def decode(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows hold a span, their likeliest tags as a whole and how probable each of these is."""
        follow = self.transitions()
        scores = own.copy()
        scores[0, 2::2] -= 30.0  # no text begins inside a span
        for i in range(1, len(own)):
            scores[i] += (scores[i - 1][:, None] + follow[:, :, None]).max(0)
        tags = np.empty((len(own), own.shape[2]), np.int64)
        tags[-1] = scores[-1].argmax(0)
        for i in range(len(own) - 1, 0, -1):
            tags[i - 1] = (scores[i - 1] + follow[:, tags[i]]).argmax(0)
        some = np.flatnonzero(tags.any(0))
        tags = tags[:, some]
        weights = np.exp(np.clip(own[:, :, some].swapaxes(1, 2), -30, 30).astype(np.float64))
        sure, _, _ = _marginals(weights, np.exp(follow.astype(np.float64)))
        return some, tags, np.take_along_axis(sure, tags[:, :, None], 2)[:, :, 0]


def _collect_spans(
    windows: list[tuple[tuple[int, int, int], np.ndarray]], tagger: Tagger, codes: list[np.ndarray], found: list[list[tuple[int, Span]]]
) -> None:
    """Add to ``found`` the spans of windows (length, text, start), each with how far inside its window it lies."""
    if not windows:
        return
    own = np.zeros((max(w[0][0] for w in windows), TAGS, len(windows)), np.float32)
    own[:, 0] = 30.0  # nothing follows a shorter window
    for column, ((length, _, _), weights) in enumerate(windows):
        own[:length, :, column] = weights
    columns, tags, sure = tagger.decode(own)
    for begin, column in np.argwhere(tags % 2 == 1).tolist():
        length, i, start = windows[columns[column]][0]
        row = tags[:length, column]
        end = begin + 1
        while end < length and row[end] == row[begin] + 1:
            end += 1
        if begin < length and sure[begin:end, column].mean() >= SURE:
            last = start + length == len(codes[i])
            inside = min(begin if start else WINDOW, WINDOW if last else length - end)
            found[i].append((inside, (KINDS[row[begin] // 2], start + begin, start + end)))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text.

    Windows are decoded side by side. Where they disagree, the span that lies
    further inside its window wins, over the whole text.
    """
    codes = [_classes(text) for text in texts]
    places = [(min(len(c) - start, WINDOW), i, start) for i, c in enumerate(codes) if len(c) for start in range(0, max(len(c) - OVERLAP, 1), WINDOW - OVERLAP)]
    places.sort()  # windows of about one length side by side
    found: list[list[tuple[int, Span]]] = [[] for _ in texts]
    waiting: list[tuple[tuple[int, int, int], np.ndarray]] = []
    for first in range(0, len(places), 256):
        some = places[first : first + 256]
        classes = np.full((some[-1][0], len(some)), CLASSES - 2, np.uint8)
        for column, (length, i, start) in enumerate(some):
            classes[:length, column] = codes[i][start : start + length]
        columns, own = tagger.promising(classes)
        waiting += [(some[c], own[: some[c][0], :, k]) for k, c in enumerate(columns)]
        if len(waiting) >= 256 or first + 256 >= len(places):
            _collect_spans(waiting, tagger, codes, found)
            waiting = []
    chosen = []
    for text, spans in zip(texts, found):
        kept: list[Span] = []
        taken: set[int] = set()
        for _, tagged in sorted(spans, key=lambda s: (-s[0], s[1])):
            span = _checked(text, tagged)
            if span and taken.isdisjoint(range(*span[1:])):
                kept.append(span)
                taken.update(range(*span[1:]))
        chosen.append(sorted(kept, key=lambda s: s[1]))
    return chosen


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those that the tagger adds where no pattern has found any."""
    by_pattern = [pattern_spans(t) for t in texts]
    by_tagger = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    result = []
    for fixed, tagged in zip(by_pattern, by_tagger):
        taken = {i for _, start, end in fixed for i in range(start, end)}
        result.append((fixed, [s for s in tagged if taken.isdisjoint(range(s[1], s[2]))]))
    return result


def learn_tagger(docs: DataFrame, per_kind: int = 600, windows: int = 2000) -> Tagger | None:
    """Train a tagger on what the patterns find in ``docs``; None if they find nothing in any text.

    All texts are searched. Of each kind, and of plain excerpts, up to ``per_kind``
    different ones chosen by their hash are taken, so that a rare kind is learned too.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple[str, int], tuple[int, str]] = {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for kind, example in _examples(text or ""):
                    order, place = divmod(xxhash.xxh32_intdigest(example.encode("utf-8", "replace")), per_kind)
                    first[kind, place] = min(first.get((kind, place), (order, example)), (order, example))
        rows = [(kind, place, order, example) for (kind, place), (order, example) in first.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(found.names, r)) for r in rows], found)

    found = pa.schema([("kind", pa.string()), ("place", pa.int64()), ("order", pa.int64()), ("text", pa.string())])
    spans = docs.select("text").mapInArrow(examples, "kind string, place long, order long, text string")
    chosen = spans.groupBy("kind", "place").agg(F.min_by("text", F.struct("order", "text")).alias("text"))
    return train_tagger(sorted((r["kind"], r["text"]) for r in chosen.collect()), windows)


def _examples(text: str) -> list[tuple[str, str]]:
    """A text's labelled spans of usual length, and plain excerpts from its beginning, middle and around digits that belong to none."""
    rows = [(kind, text[start:end]) for kind, start, end in pattern_spans(text) if end - start < EXAMPLE]
    marks = [m.start() for m in itertools.islice(MARK.finditer(text), 3)]
    for place in [0, len(text) // 2, *marks]:
        excerpt = text[max(place - 30, 0) : place + 90]
        if excerpt and not re.search(r"@|\+[0-9]|[0-9][0-9 .-]{5,}[0-9]|[0-9]\)", excerpt):
            rows.append(("plain", excerpt))
    return rows


def _loosened(kind: str, span: str, rng: np.random.Generator) -> str:
    """The span as people also write it: other or no separators, no country code, signs as words."""

    def one_of(*forms: str) -> str:
        return forms[rng.integers(len(forms))]

    if kind == "email":
        at, dot = one_of((" at ", " dot "), (" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" @ ", "."), (" at ", "."), ("[at]", "."))
        local, _, domain = span.partition("@")
        if rng.random() < 0.5:  # a short name at a short domain
            local, domain = re.split("[._%+-]", local)[0][: int(rng.integers(2, 9))] or local, ".".join(domain.split(".")[-2:])
        return local + at + domain.replace(".", dot)
    if kind == "ip":
        return span.replace(".", one_of(" . ", " dot ", "-", "[.]"))
    if kind == "card":
        digits, gap = _digits(span), one_of(".", "/", "  ", " - ", "")
        return gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    local = _digits(re.sub(r"^\+[0-9]{1,2}[ .-]+", "", span))[-int(rng.integers(8, 11)) :]
    size, gap = rng.integers(2, 4), one_of(" ", " ", "-", ".", "", "")
    head = one_of("", "0", "0", f"{rng.integers(1, 10)}{gap}")
    return head + gap.join(local[i : i + size] for i in range(0, len(local) - 1, size) if len(local) - i > 1)


def train_tagger(rows: list[tuple[str, str]], windows: int = 2000, length: int = 100, seed: int = 11) -> Tagger | None:
    """Fit a tagger to windows composed of labelled spans, alone or in a row, between plain excerpts."""
    spans = {k: [text for kind, text in rows if kind == k] for k in KINDS}
    kinds = [k for k in KINDS if spans[k]]
    plain = [text for kind, text in rows if kind == "plain"] or [" "]
    if not kinds:
        return None
    rng = np.random.default_rng(seed)
    classes, tags = np.full((length, windows), CLASSES - 2, np.uint8), np.zeros((length, windows), np.int64)
    for column in range(windows):
        text = plain[rng.integers(len(plain))]
        text = text[len(text) - int(rng.integers(len(text) + 1)) :].rstrip(" ") + " " if rng.random() < 0.9 else ""
        labels = [0] * len(text)
        for _ in range(rng.choice([0, 1, 2, 3], p=[0.15, 0.4, 0.3, 0.15])):
            kind = (kinds + kinds[:1])[rng.integers(len(kinds) + 1)]  # emails, the most varied, twice as often
            span = spans[kind][rng.integers(len(spans[kind]))]
            if rng.random() < 0.5:
                span = _loosened(kind, span, rng)
            tag = 1 + 2 * KINDS.index(kind)
            gap = (" ", " ", ", ", ". ", "\n")[rng.integers(5)]
            text += span + gap
            labels += [tag, *[tag + 1] * (len(span) - 1), *[0] * len(gap)]
        text = (text + plain[rng.integers(len(plain))])[:length]
        classes[: len(text), column] = _classes(text)
        labels = labels[:length]
        tags[: len(labels), column] = labels
    tagger = Tagger()
    tagger.fit(classes, tags)
    return tagger


SPANS = "array<struct<kind: string, start: long, end: long, fixed: boolean>>"


def find_private_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``spans`` to every row: personal data found by the patterns (``fixed``) and further one by the tagger.

    Spans are (kind, start, end, fixed) with offsets in characters, ordered by kind
    (email, ip, card, phone) and start. A null or empty text has none. Other
    columns are kept, ``spans`` replaced. Needs ``text``.
    """
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() != "spans"])
    schema = docs.withColumn("spans", F.lit(None).cast(SPANS)).schema
    names = ("kind", "start", "end", "fixed")
    spans = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.bool_())))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            rows = []
            for fixed, added in find_spans([t or "" for t in block.column("text").to_pylist()], tagger):
                every = [(*s, True) for s in fixed] + [(*s, False) for s in added]
                rows.append([dict(zip(names, s)) for s in sorted(every, key=lambda s: (KINDS.index(s[0]), s[1]))])
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(rows, spans)], [*block.schema.names, "spans"])

    return docs.mapInArrow(find, schema)


def mask_private_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced as one, named after the first. Null texts stay null; other columns stay as they are.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = block.column("text").to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            masked = [None if t is None else _masked(t, [*f, *a]) for t, (f, a) in zip(texts, found)]
            yield block.set_column(block.schema.get_field_index("text"), "text", pa.array(masked, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def _masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])

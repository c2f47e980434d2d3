"""Address rules with aliases, preference pairs and personal-data patterns against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re

from renewlens.llm.preferences import format_preferences
from renewlens.llm.private_data import pattern_spans
from renewlens.llm.url_filter import filter_urls

RULES = [("org", "/", "allow"), ("b.org", "/x", "block"), ("a.b.org", "/x", "allow"), ("net", "", "block"), ("c.net", "/y/", "allow")]


def split_address(url):
    host, _, path = url.split("://")[1].partition("/")
    return host.lower(), f"/{path}"


def rule_of(url):
    host, path = split_address(url)
    fitting = [(len(h + p), v == "allow", h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return max(fitting)[2:] if fitting else (None, None)


def test_rules_and_aliases(spark):
    rng = random.Random(4)
    hosts = ["b.org", "A.b.org", "net", "c.net", "d.com", "e.com", "f.com", "g.com", "xorg.com"]
    addresses = [f"http://{h}/{p}" for h in hosts for p in ("x", "y/1", "z", "w/2/3")]
    links = [(a, rng.choice(addresses) if rng.random() < 0.4 else None) for a in addresses]
    pages = [(i, a, f'<link rel="canonical" href="{b}">' if b else None, "extra") for i, (a, b) in enumerate(links * 2)]
    redirects = [(rng.choice(addresses), rng.choice(addresses)) for _ in range(6)]

    group = {split_address(a): {split_address(a)} for a in addresses}
    for a, b in [(a, b) for a, b in links if b] + redirects:
        joined = group[split_address(a)] | group[split_address(b)]
        group |= dict.fromkeys(joined, joined)
    says = {split_address(a): rule_of(a)[1] for a in addresses}
    expected = {}
    for i, url, _, _ in pages:
        rule, verdict = rule_of(url)
        others = {says[a] for a in group[split_address(url)]}
        expected[i] = (*split_address(url), rule, verdict or ("block" if "block" in others and "allow" not in others else "allow"))
    assert {v for *_, rule, v in expected.values() if rule is None} == {"allow", "block"}

    found = filter_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string, verdict string"),
        spark.createDataFrame(RULES, "host string, path string, verdict string"),
        spark.createDataFrame(redirects, "a string, b string"),
    ).collect()
    assert len(found) == len(pages)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == expected


def test_preference_pairs(spark):
    rng = random.Random(5)

    def conversation():
        return [(rng.choice(["user", "assistant"]), rng.choice(["a", "b", None])) for _ in range(rng.randrange(1, 6))]

    good, bad = ({i: conversation() for i in range(80)} for _ in range(2))
    bad |= {i: good[i][: rng.randrange(1, 6)] + bad[i][:1] for i in range(0, 80, 2)}
    schema = "pair_id long, turn long, role string, text string"

    def table(side):
        rows = [(i, n, *turn) for i, turns in side.items() for n, turn in enumerate(turns)]
        return spark.createDataFrame(rng.sample(rows, len(rows)), schema)

    def segments(turns):
        return [s for role, text in turns for s in ((f"<|{role}|>\n", False), (f"{text or ''}\n<|end|>\n", role == "assistant"))]

    rows = format_preferences(table(good), table(bad)).collect()
    assert len(rows) == 80
    for row in rows:
        one, other = good[row["pair_id"]], bad[row["pair_id"]]
        shared = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
        assert row["prompt_turns"] == shared
        assert row["prompt"] == "".join(text for text, _ in segments(one[:shared]))
        assert [tuple(s) for s in row["chosen"]] == segments(one[shared:])
        assert [tuple(s) for s in row["rejected"]] == segments(other[shared:])


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """The fixed patterns as they are stated, leftmost first, with their conditions."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, fits) in rules.items() for m in re.finditer(pattern, text) if fits(m[0])]


def test_personal_data_patterns():
    rng = random.Random(6)
    # Pieces made up for the test, joined at random so that patterns touch and overlap.
    pieces = ["4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.1", "255.256.1.1", "+1 (555) 555-0100", "jo.do@mail.example.com"]
    pieces += ["@", ".", "-", " ", "+", "7", "00", "a", "é", "(", "\n", "x@y", ".z", "1.2.3", "%"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 9)))
        assert pattern_spans(text) == plain_spans(text), text
        found += len(pattern_spans(text))
    assert found > 10_000

"""All hosts and paths in these tests are synthetic."""

import math
import random
import re

import pytest

from semgraph.llm import jobs, url_filter
from semgraph.llm.jobs import URL_RULES
from semgraph.llm.url_filter import Rule, classify_urls
from tests.llm.rows import sort_null_safe, table
from tests.tables import read_table_rows

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/#x", "badexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://bare.net?a=/b", "bare.net", "", None, "allow"),
        ("http://port.net:80/", "port.net:80", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "://m.example.com/de/a://b",
            "m.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        ("ftp://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("http://deep.test" + "/a" * 50_000, "deep.test", "/a" * 50_000, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/x")),
    ]
    expected = [(index or None, *case) for index, case in enumerate(cases)] * 2
    pages = table(spark, [row[:2] for row in expected], PAGES_SCHEMA).selectExpr(
        "*", "1 host", "2 bad"
    )
    actual = classify_urls(pages, URL_RULES).collect()
    assert sort_null_safe(row[:5] for row in actual) == sort_null_safe(
        (r[0], *r[2:]) for r in expected
    )


@pytest.mark.parametrize("large", [False, True])
def test_templates_generalize_to_unseen_urls_and_block_by_purity(
    spark, request, monkeypatch, large
):
    if large:
        monkeypatch.setattr(url_filter, "TASK_SEGMENTS", 30)
        request.getfixturevalue("nothing_is_small")
    names = [
        "ash",
        "birch",
        "cedar",
        "elm",
        "fir",
        "oak",
        "pine",
        "yew",
        "larch",
        "lime",
    ]
    labeled = [(f"a.test/user/{name}/ads", True) for name in names]
    labeled += [(f"a.test/user/{name}/posts", False) for name in names]
    labeled += [
        (f"a.test/{section}/{n}.html", True)
        for section in ("bets", "pills")
        for n in range(6)
    ]
    labeled += [(f"a.test/bets/feed/{n}", True) for n in range(6)]
    labeled += [(f"a.test/news/{n}.html", n == 0) for n in range(12)]
    labeled += [(f"a.test/few/{n}", True) for n in range(2)]
    unseen = {
        "a.test/user/maple/ads": ("/user/*/ads", 11 / 12, "block"),
        "a.test/user/maple/posts": ("/user/*/posts", 1 / 12, "allow"),
        "a.test/pills/777.html": ("/{bets,...}/{<n>.html,...}", 13 / 14, "block"),
        "a.test/pills/feed/1": ("/{bets,...}/{<n>.html,...}/<n>", 7 / 8, "block"),
        "a.test/news/777.html": ("/news/<n>.html", 2 / 14, "allow"),
        "a.test/few/9": ("/few/<n>", 3 / 4, "allow"),
        "b.test/pills/0123456789abcdef0123": ("/pills/<id>", 1 / 2, "allow"),
    }
    urls = [*(url for url, _ in labeled), *unseen]
    pages = table(
        spark, [(n, f"https://{url}") for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    labels = table(
        spark,
        [(n, row[1]) for n, row in enumerate(labeled)],
        "page_id long, bad boolean",
    )
    actual = (
        classify_urls(pages, labels=labels)
        .where(f"page_id >= {len(labeled)}")
        .collect()
    )
    assert {
        r.host + r.path: (r.template, r.purity, r.verdict) for r in actual
    } == unseen


def test_distinguishes_paths_with_long_common_prefix(spark):
    prefix, suffixes = "/a" * 40, ["posts", "ads"]
    pages = table(
        spark,
        [(n, f"http://a.test{prefix}/{suffixes[n % 2]}/{n}") for n in range(14)],
        PAGES_SCHEMA,
    )
    labels = table(
        spark, [(n, n % 2 == 1) for n in range(12)], "page_id long, bad boolean"
    )
    actual = sorted(
        classify_urls(pages, labels=labels).where("page_id >= 12").collect()
    )
    assert [(row.template, row.verdict) for row in actual] == [
        (f"{prefix}/posts/<n>", "allow"),
        (f"{prefix}/ads/<n>", "block"),
    ]


def reference_pattern_tree(pages, template=()):
    """Recursively yield (id, template, purity) for each (id, segments, label) page of one host."""

    def count_labels(members):
        labels = [is_bad for *_, is_bad in members if is_bad is not None]
        return len(labels), sum(labels)

    terminal_pages = [page for page in pages if not page[1]]
    children = {}
    num_labeled, num_bad = count_labels(terminal_pages)
    yield from (
        (id_, "/" + "/".join(template), (num_bad + 1) / (num_labeled + 2))
        for id_, *_ in terminal_pages
    )
    for id_, segments, label in (page for page in pages if page[1]):
        children.setdefault(segments[0], []).append((id_, segments[1:], label))
    rare = [name for name in children if len(children[name]) < 5]
    renamed = dict.fromkeys(rare if len(rare) >= 8 else [], "*")
    merged = {}
    label_counts = {name: count_labels(members) for name, members in children.items()}
    for majority_bad in (False, True):
        group = {
            name: (n, b)
            for name, (n, b) in label_counts.items()
            if n >= 5 and (b > n / 2) == majority_bad
        }
        total, total_bad = (sum(counts[i] for counts in group.values()) for i in (0, 1))
        for name, (n, b) in group.items() if len(group) > 1 else ():
            std_error = math.sqrt(
                total_bad / total * (1 - total_bad / total) * (1 / n + 1 / (total - n))
            )
            if abs(b / n - (total_bad - b) / (total - n)) <= 2 * std_error:
                renamed[name] = f"{{{min(group)},...}}"
    for name, members in children.items():
        merged.setdefault(renamed.get(name, name), []).extend(members)
    for name, members in merged.items():
        yield from reference_pattern_tree(members, (*template, name))


@pytest.mark.parametrize("task_segments", [url_filter.TASK_SEGMENTS, 400])
def test_templates_match_reference_pattern_tree(spark, monkeypatch, task_segments):
    monkeypatch.setattr(url_filter, "TASK_SEGMENTS", task_segments)
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    hosts = {"a": [], "b": []}
    for id_ in range(1500):
        segments = rng.choices(
            letters, [n**-1.5 for n in range(1, 28)], k=rng.randrange(4)
        )
        is_bad = rng.random() < (0.95 if "b" in segments else 0.1) if id_ % 4 else None
        hosts["a" if id_ % 7 else "b"].append((id_, segments, is_bad))
    rows = [
        (n, f"x://{host}/{'/'.join(s)}", is_bad)
        for host in hosts
        for n, s, is_bad in hosts[host]
    ]
    pages = table(spark, rows, f"{PAGES_SCHEMA}, spam boolean")
    actual = classify_urls(pages, labels=pages["spam"]).collect()
    expected = sorted(
        row
        for host_pages in hosts.values()
        for row in reference_pattern_tree(host_pages)
    )
    assert sorted((row.page_id, row.template, row.purity) for row in actual) == expected
    assert all(any(marker in row.template for row in actual) for marker in "*{")
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_crawler_trap_does_not_spill_per_path_level(spark, monkeypatch):
    spill_calls, original_spill = [], url_filter.spill
    monkeypatch.setattr(
        url_filter, "spill", lambda df: spill_calls.append(df) or original_spill(df)
    )
    trap_pages = [(n, f"http://a.test{'/on' * n}/off") for n in range(200)]
    assert (
        classify_urls(table(spark, trap_pages, PAGES_SCHEMA)).count() == 200
        and len(spill_calls) == 2
    )


def test_url_verdicts_blocks_thin_content_templates(spark, tmp_path):
    words = " ".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    full_html = f"<p>{words}</p>"
    thin_html = f"<NAV>{words}</NAV><!-- {words} -->gone &amp; <script>{words}"
    rows = [(n, f"http://a.test/tag/{n}", thin_html) for n in range(20)]
    rows += [(n, f"http://a.test/post/{n}", full_html) for n in range(20, 40)]
    rows += [
        (40, "http://a.test/tag/40", full_html),
        (41, "http://a.test/post/41", thin_html),
    ]
    rows += [
        (42, "http://a.test/tag/42", None),
        (43, "http://a.test/post/43", "<" * 200_000),
    ]
    table(spark, rows, f"{PAGES_SCHEMA}, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    blocked = jobs.url_verdicts(spark, tmp_path).where("verdict = 'block'").collect()
    assert sorted(row.page_id for row in blocked) == [*range(20), 40, 42]


def test_url_verdicts_on_sample_data(spark, sample):
    actual = {row.page_id: row for row in jobs.url_verdicts(spark, sample).collect()}
    for page in read_table_rows(sample, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", f"{page.url}#://").groups()
        matching_rules = [
            r for r in URL_RULES if f".{host.lower()}".endswith(f".{r.host}")
        ]
        matching_rules = [
            (r.host + r.path, r.verdict)
            for r in matching_rules
            if path.startswith(r.path)
        ]
        fallback = None, "block" if actual[page.page_id].purity >= 0.85 else "allow"
        expected = max(matching_rules, key=lambda rule: len(rule[0]), default=fallback)
        assert actual[page.page_id][1:5] == (host.lower(), path, *expected)
    assert len({row.purity for row in actual.values() if row.rule is None}) > 5


def test_rule_verdicts_are_used_as_template_labels(spark):
    pages = table(
        spark, [(n, f"http://a.test/item/{n}") for n in range(10, 21)], PAGES_SCHEMA
    )
    last_row = max(classify_urls(pages, [Rule("block", "test", "/item/1")]).collect())
    assert (last_row.path, last_row.rule, last_row.verdict) == (
        "/item/20",
        None,
        "block",
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_RULES).collect() == []

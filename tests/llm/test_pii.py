"""Test PII detection and masking. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from semgraph.llm import pii
from semgraph.llm.pii import sanitise
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_%@.+- ()\n0179é😀",
    *[
        "a@b.example",
        "@x.y",
        "192.0.2.1",
        "256",
        ".0255",
        "4111 1111 1111 1111",
        "4111-1111",
    ],
    *["4222222222222", "+1 (555) 010-0199", "+44 20"],
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def reference_masked_text(text):
    parts, cursor = [], 0
    for kind, start, end in sorted(
        reference_pii_spans(text), key=lambda s: (s[1], -s[2], s[0])
    ):
        parts += [text[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_spans_and_masked_text_match_reference_patterns(spark):
    rng = random.Random(8)
    lengths = [*(rng.randrange(12) for _ in range(1500)), 20_000]
    rows = [
        *enumerate("".join(rng.choices(TEXT_FRAGMENTS, k=k)) for k in lengths),
        *make_edge_case_rows(),
    ]
    rows.append((5000, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1"))
    actual = sanitise(table(spark, rows), max_disclosure=1).collect()
    assert sort_null_safe(
        (r.doc_id, [s[:3] for s in r.spans], r.text) for r in actual
    ) == sort_null_safe(
        (doc_id, reference_pii_spans(text), reference_masked_text(text or ""))
        for doc_id, text in rows
    )


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 400_000,
        "7 " * 200_000,
        "a" * 400_000 + " @",
        "a@" + "b." * 200_000 + "c",
    ]
    result_df = sanitise(table(spark, [*enumerate([*texts, "a@b.c " * 20_000])]))
    assert [
        size
        for _, size in sorted(result_df.selectExpr("doc_id", "size(spans)").collect())
    ] == [
        *[0, 0, 0, 1],
        20_000,
    ]


@pytest.mark.parametrize("large", [False, True])
def test_quasi_identifiers_are_generalised_or_removed(spark, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(12)
    common_words = "write to quiet or at about a clinic with"
    rows = [
        (n, f"{common_words} {' '.join(generate_words(rng, 9))}")
        for n in range(100, 200)
    ]
    rows += [
        (n, f"Write to Quillon or Xyzzy{'!' * n} at q@mail.example") for n in range(3)
    ]
    rows += [(n, f"A clinic{'!' * n} with Zedovir or Moon Pox") for n in range(10, 13)]
    rows += [(n, "Write to Loner at l@mail.example") for n in range(20, 26)]
    rows += [(n, f"Faraway {'or ' * (70 + n)}f@mail.example") for n in range(30, 33)]
    actual = {
        row.doc_id: row for row in sanitise(table(spark, rows), ["moon pox"]).collect()
    }
    assert actual[1].text == "Write to qui* or [REMOVED]! at [EMAIL]"
    assert [s[:3] for s in actual[1].spans] == [
        ("email", 30, 44),
        ("term", 9, 16),
        ("term", 20, 25),
    ]
    assert actual[10].text.endswith("! with [REMOVED] or [PROTECTED]")
    assert actual[20].text == "Write to [REMOVED] at [EMAIL]"
    assert actual[30].text == f"[REMOVED] {'or ' * 100}[EMAIL]"
    assert all(actual[doc_id].text == text for doc_id, text in rows[:100])


def test_scores_entity_that_occurs_in_only_one_document(spark):
    rows = [
        (0, "Ask Hermit at h@mail.example"),
        *((n, f"ask at desk {n}") for n in range(1, 100)),
    ]
    assert sanitise(table(spark, rows)).where("doc_id = 0").first().text == (
        "Ask [REMOVED] at [EMAIL]"
    )


def test_redacting_ordinary_words_requires_more_evidence_than_names(spark):
    rows = [(0, "Ask Hermit or quill about xenon at ivy.quill@mail.example")]
    rows += [(n, f"{n} zinc at z@mail.example") for n in range(1, 9)]
    rows += [(n, f"ask or about at {n % 9}") for n in range(10, 200)]
    assert [row.text for row in sorted(sanitise(table(spark, rows)).collect())[:2]] == [
        "Ask [REMOVED] or [REMOVED] about xenon at [EMAIL]",
        "1 [REMOVED] at [EMAIL]",
    ]


@pytest.mark.parametrize("directory_entities", [pii.DIRECTORY_ENTITIES, 2])
def test_term_spans_match_brute_force_disclosure_scoring(
    spark, monkeypatch, directory_entities
):
    monkeypatch.setattr(pii, "DIRECTORY_ENTITIES", directory_entities)
    rng = random.Random(3)
    texts = [generate_words(rng, 80, 3000) for _ in range(200)]
    for index, words in enumerate(texts[:60]):
        for person_id in {index % 25, rng.randrange(50)}:
            words[:] = [
                f"n{person_id}ame",
                *words,
                f"n{person_id}ame@mail.example",
                f"192.0.2.{person_id}",
            ]
    for first_id in (20, 40, 45):
        texts.append(
            [
                f"Name{n} plain n{n}ame@mail.example"
                for n in range(first_id, first_id + 20)
            ]
        )
    rows = [*enumerate(map(" ".join, texts + texts[:5] + texts[-1:]))]
    inverted_index, names = defaultdict(set), set()
    for doc_id, text in rows:
        entities = [
            (kind, text[start:end]) for kind, start, end in reference_pii_spans(text)
        ]
        words = re.findall(r"\w+", text)
        names.update(
            word for word in words if entities and not all(map(str.islower, word))
        )
        names.update(
            part for _, value in entities for part in re.findall(r"\w+", value)
        )
        words = [word.lower() for word in words]
        for key in (*entities, *words, *(f"{word[:3]}*" for word in words)):
            inverted_index[key].add(doc_id)
    names = {name.lower() for name in names}

    def discloses(term, entity):
        prior = len(inverted_index[entity]) / len(rows)
        pseudocount = 0.5 if term in names or term.endswith("*") else len(rows) ** 0.1
        cooccurrences = len(inverted_index[term] & inverted_index[entity])
        posterior = (cooccurrences + pseudocount * prior) / (
            len(inverted_index[term]) + pseudocount
        )
        return math.log(posterior / prior) / -math.log(prior) > 0.9

    def find_term_spans(text):
        pii_spans = reference_pii_spans(text)
        entities = [(kind, text[start:end]) for kind, start, end in pii_spans]
        for word in re.finditer(r"\w+", text):
            is_masked = any(
                start <= word.start() and word.end() <= end
                for _, start, end in pii_spans
            )
            if not is_masked and any(
                discloses(word[0].lower(), entity) for entity in entities
            ):
                stem = f"{word[0][:3].lower()}*"
                should_remove = len(word[0]) <= 3 or any(
                    discloses(stem, entity) for entity in entities
                )
                yield "term", *word.span(), "[REMOVED]" if should_remove else stem

    expected = {doc_id: [*find_term_spans(text)] for doc_id, text in rows}
    actual = sanitise(table(spark, rows)).select("doc_id", "spans").collect()
    assert {
        r.doc_id: [tuple(s) for s in r.spans if s.kind == "term"] for r in actual
    } == expected
    assert all(expected[doc_id][0][1] == 0 for doc_id in range(60))


def test_scales_linearly_on_contact_directories_and_long_documents(spark, monkeypatch):
    n_people, n_rare_words = 5000, 200_000
    entries = [f"Person{n} p{n}@mail.example" for n in range(n_people)]
    rows = [*enumerate(entries), (-1, ", ".join(entries)), (-2, "; ".join(entries))]
    rows.append(
        (-3, "l@mail.example " + " ".join(f"Rare{n}" for n in range(n_rare_words)))
    )
    spilled_dfs, original_spill = [], pii.spill
    monkeypatch.setattr(
        pii,
        "spill",
        lambda df: spilled_dfs.append(spilled_df := original_spill(df)) or spilled_df,
    )
    span_counts = dict(
        sanitise(table(spark, rows)).selectExpr("doc_id", "size(spans)").collect()
    )
    assert [span_counts[n] for n in (0, -1, -2, -3)] == [
        2,
        2 * n_people,
        2 * n_people,
        1 + n_rare_words,
    ]
    assert max(df.count() for df in spilled_dfs) < n_rare_words + 20 * n_people


def test_query_plans_contain_no_python_udfs(spark, sample, monkeypatch, capsys):
    def explain_inputs(func):
        def wrapper(*args, **kwargs):
            for arg in args[:2]:
                getattr(arg, "rows", arg).explain()
            return func(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(pii, "spill", explain_inputs(pii.spill))
    monkeypatch.setattr(pii, "join_facts", explain_inputs(pii.join_facts))
    sanitise(spark.read.parquet(f"{sample}/documents.parquet")).explain()
    plans = capsys.readouterr().out
    assert "regexp_extract_all" in plans and not re.search("Python|Pandas|Arrow", plans)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(table(spark, [])).collect() == []

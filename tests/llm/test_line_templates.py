import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from rakewell.llm.line_templates import (
    TemplateSettings,
    drop_recurring_lines,
    find_recurring_templates,
)
from rakewell.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
    generate_words,
)


def brute_force_remove_boilerplate(
    texts: dict[int, str], settings: TemplateSettings
) -> dict[int, str]:
    """Remove recurring lines from each text, using a dictionary-based parse tree."""
    leaves = defaultdict(list)
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            tokens = re.findall(r"[^ \t\r]+", line)
            masked = [
                "<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens
            ]
            match_tokens = masked if any(map(str.isalpha, "".join(masked))) else tokens
            if tokens:
                leaves[len(tokens), *masked[: settings.depth]].append(
                    (doc_id, line_no, match_tokens)
                )
    lines_by_template = defaultdict(list)
    for lines in leaves.values():
        support = Counter(
            entry for _, _, tokens in lines for entry in enumerate(tokens)
        )
        for doc_id, line_no, tokens in lines:
            counts = [
                support[entry] * (support[entry] >= settings.min_documents)
                for entry in enumerate(tokens)
            ]
            cluster_size = sorted(counts)[
                -math.ceil(round(len(tokens) * settings.similarity, 9))
            ]
            template = [
                token if 2 * count > cluster_size or not cluster_size else "<*>"
                for token, count in zip(tokens, counts)
            ]
            lines_by_template[tuple(template)].append((doc_id, line_no))
    recurring = [
        lines
        for lines in lines_by_template.values()
        if len(dict(lines)) >= settings.min_documents
    ]
    dropped = {
        line for lines in recurring for line in lines if line[0] != min(lines)[0]
    }
    return {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in dropped
        )
        for doc_id, text in texts.items()
    }


def generate_boilerplate_documents(num_docs: int) -> tuple[list[str], list[tuple]]:
    """Return document bodies and rows that wrap them in synthetic boilerplate with variable fields."""
    rng = random.Random(0)
    bodies = [
        f"{generate_text(rng, 12)}\n\n{n} {n + 1} {n + 2}\nPosted by {generate_text(rng, 6)}"
        for n in range(num_docs)
    ]
    footers = [
        f"Posted by {generate_words(rng, 1)[0]} on 2024-01-{n} in  {'abc'[n % 3]}\tnews\r"
        for n in range(num_docs)
    ]
    return bodies, [
        (n, f"Page {n} of {num_docs}\n{body}\n{footers[n]}")
        for n, body in enumerate(bodies)
    ]


def test_replaces_variable_fields_with_wildcards(spark):
    _, rows = generate_boilerplate_documents(18)
    assert sorted(
        map(tuple, find_recurring_templates(table(spark, rows)).collect())
    ) == [
        ("Page <*> of <*>", 18, 0),
        ("Posted by <*> on <*> in <*> news", 18, 0),
    ]


def test_edge_case_rows(spark, cluster_plans):
    bodies, rows = generate_boilerplate_documents(6)
    expected = [(n, body, 6, 2) for n, body in enumerate(bodies)]
    unchanged = [
        (7, None, 0),
        (8, "", 0),
        (9, "only here\n" * 9, 10),
        *[(10, "one repeated row", 1)] * 6,
    ]
    rows = rows + rows[-1:] * 6
    expected = expected + expected[-1:] * 6
    long_line = generate_text(random.Random(1), 100_000)
    rows += [row[:2] for row in unchanged] + [
        (None, "Page 1 of 2"),
        (11, "Page 3 of 4\n" * 20_000 + long_line),
    ]
    expected += [(*row, 0) for row in unchanged] + [
        (None, "", 1, 1),
        (11, long_line, 20_001, 20_000),
    ]
    docs = with_conflicting_columns(table(spark, rows), "line", "n_lines")
    result = drop_recurring_lines(docs, keep_first=False).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result
    ) == Counter(expected)
    assert_conflicting_columns_preserved(result)


def test_large_leaf_groups_match_brute_force(spark):
    rng = random.Random(2)
    tokens = ["a", "b", "c", "d", "e", "x1", "7", "-"]
    weights = [20, 8, 4, 2, 1, 2, 2, 1]
    lines = [
        " ".join(rng.choices(tokens, weights, k=rng.randint(0, 9))) for _ in range(600)
    ]
    texts = {n: "\n".join(lines[4 * n : 4 * n + 4]) for n in range(150)}
    settings = TemplateSettings(min_documents=3, depth=1, similarity=0.5)
    result = drop_recurring_lines(table(spark, texts.items()), settings).collect()
    assert {row.doc_id: row.text for row in result} == brute_force_remove_boilerplate(
        texts, settings
    )


def test_empty_table(spark):
    assert drop_recurring_lines(table(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, small):
    docs = pq.read_table(small.path("documents"))
    texts = dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    result = deduplicated_lines(spark, small.folder)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert (
        {row.doc_id: row.text for row in result.collect()}
        == brute_force_remove_boilerplate(texts, TemplateSettings())
        != texts
    )

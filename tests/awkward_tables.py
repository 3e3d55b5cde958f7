"""Generate small survey program tables that cover many edge cases.

All interviews, free-text answers, malformed lines and invalid documents are synthetic test data.
"""

import csv
import io
import itertools
import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rakewell.questionnaire import ANSWERS, DEMOGRAPHICS, LIKERT_LABELS
from rakewell.sources.deliveries import HEADER
from rakewell.sources.tables import RECORD_SCHEMA, SCHEMAS

SHARES = {
    "age": {"18-34": 0.31, "35-49": 0.24, "50-64": 0.26, "65+": 0.19},
    "gender": {"Woman": 0.52, "Man": 0.48},
    "educ": {"No college": 0.41, "Some college": 0.28, "Bachelor+": 0.31},
    "region": {"Northeast": 0.17, "Midwest": 0.22, "South": 0.37, "West": 0.24},
    "income": {"Under $40k": 0.29, "$40k–$80k": 0.34, "Over $80k": 0.37},
}
INVALID_LABELS = [None, None, "south", "Man ", "$40k-$80k", "Refused"]
WORRIES = ["Wages not keeping up", "Job loss / automation", "Housing costs"] * 4 + [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "a,b",
        '"',
        '""',
        'say "when"',
        "back\\slash\\",
        '\\"',
        "two\nlines\n",
    ),
    *(
        "cr\rand\r\ncrlf",
        "#first",
        "null",
        "NaN",
        "café",
        "café",
        "～",
        "\U0001f4b8",
        'long, "x" ' * 1500,
    ),
]
START = datetime(2025, 6, 20, tzinfo=UTC)

(
    HOT,
    DIRTY,
    SINGLE,
    NO_ELDERS,
    UNANSWERED,
    CONSTANT,
    PAIR,
    UNREGISTERED,
    WITHDRAWN,
    EMPTY,
    NEW,
) = range(1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def write(folder: Path) -> None:
    rng = random.Random(7)
    tables = {
        "responses": _make_responses(rng),
        "waves": _make_waves(),
        "panel_members": [
            {
                "person_id": 3 * n - 50,
                "area_id": _random_area(rng),
                **_make_person(rng, 0.03),
            }
            for n in range(700)
        ],
        "member_scores": _make_scores(rng),
        "delivery_lines": _make_delivery_lines(rng),
        "response_changes": _make_changes(rng),
        "target_files": [
            {"file_id": n, "body": body} for n, body in enumerate(_make_target_bodies())
        ],
        "archived_reports": [
            {"report_id": n, "body": body}
            for n, body in enumerate(_make_report_bodies())
        ],
        "pop_targets": _make_targets(),
        "population_cells": _make_population(rng),
        "score_coefs": _make_coefs(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        ),
    )


def _random_area(rng: random.Random) -> int | None:
    return rng.choice([1, 1, 1, 2, 3, 4, 99, None])


def _make_person(rng: random.Random, stray: float) -> dict:
    return {
        name: rng.choice(INVALID_LABELS if rng.random() < stray else list(SHARES[name]))
        for name in DEMOGRAPHICS
    }


def _make_interview(
    rng: random.Random, wave_id: int, respondent_no: int, stray: float = 0.0
) -> dict:
    def maybe_corrupt(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < stray else value

    person = _make_person(rng, stray)
    stress = rng.randint(1, 5)
    support_prob = 0.15 + 0.08 * stress + 0.3 * (person["income"] == "Under $40k")
    completed_at = START + timedelta(hours=rng.randrange(400))
    return {
        "wave_id": wave_id,
        "respondent_id": f"R{respondent_no:04d}",
        "person_id": rng.choice(
            [None, 1, 1, *(3 * rng.randrange(300) - 50 for _ in range(4))]
        ),
        "area_id": _random_area(rng),
        **person,
        "q1_policy_likert": maybe_corrupt(
            rng.choice(LIKERT_LABELS), None, "Don't know"
        ),
        "q1_support_binary": maybe_corrupt(
            int(rng.random() < support_prob), None, 9, -1
        ),
        "q2_worry": rng.choice(WORRIES),
        "q3_financial_stress": maybe_corrupt(stress, None, 0, 99),
        "q4_econ_confidence": maybe_corrupt(
            max(1, 6 - stress - rng.randrange(3)), None, 6, -9
        ),
        "support_prob": maybe_corrupt(
            round(support_prob + rng.random() / 10, 3),
            None,
            math.nan,
            math.inf,
            -0.2,
            0.18,
            0.5,
            0.78,
        ),
        "base_weight": maybe_corrupt(
            round(rng.lognormvariate(wave_id, 0.7), 1),
            None,
            math.nan,
            math.inf,
            0.0,
            -1.0,
        ),
        "completed_at": maybe_corrupt(completed_at, None),
        "received_at": completed_at
        + timedelta(hours=rng.choice([-1, 12, 12, 48, 49, 900])),
    }


def _make_responses(rng: random.Random) -> list[dict]:
    null_fields = dict.fromkeys([*ANSWERS, "income", "support_prob", "base_weight"])
    rows = [
        *(_make_interview(rng, HOT, n) for n in range(420)),
        *(_make_interview(rng, DIRTY, n, stray=0.12) for n in range(260)),
        _make_interview(rng, SINGLE, 0),
        *(
            row
            for n in range(130)
            if (row := _make_interview(rng, NO_ELDERS, n))["age"] != "65+"
        ),
        *(_make_interview(rng, UNANSWERED, n) | null_fields for n in range(20)),
        *(
            _make_interview(rng, CONSTANT, n)
            | {"q3_financial_stress": 3, "base_weight": 0.1}
            for n in range(70)
        ),
        *(
            _make_interview(rng, PAIR, n)
            | {"q1_support_binary": n, "q3_financial_stress": n + 1}
            for n in range(2)
        ),
        *(
            _make_interview(rng, UNREGISTERED, n)
            | dict.fromkeys(DEMOGRAPHICS)
            | {"q1_support_binary": 1}
            for n in range(55)
        ),
        *(_make_interview(rng, WITHDRAWN, n) for n in range(3)),
    ]
    return rows + [rows[0]] * 70 + rng.sample(rows[:680], 15)


def _make_waves() -> list[dict]:
    target_sizes = {
        HOT: None,
        DIRTY: 100,
        SINGLE: 1,
        NO_ELDERS: 50,
        UNANSWERED: 0,
        CONSTANT: 900,
        PAIR: 2,
        EMPTY: 25,
    }
    return [
        {
            "wave_id": wave_id,
            "study_id": int(wave_id == PAIR),
            "wave_no": 40 - 3 * wave_id,
            "field_start": date(2025, 6, 1),
            "field_end": date(2025, 8, 1),
            "target_n": target_n,
            "benchmark_rate": [0.4, None, math.nan][wave_id % 3],
        }
        for wave_id, target_n in target_sizes.items()
    ]


def _make_scores(rng: random.Random) -> list[dict]:
    def random_score(decimals: int) -> float | None:
        return (
            rng.choice([None, math.nan, -1.0, 41.0, 0.0, 1.0])
            if rng.random() < 0.1
            else round(rng.random(), decimals)
        )

    random_rows = [
        {
            "person_id": 3 * n - 50,
            "score_a": random_score(6),
            "score_b": random_score(1),
        }
        for n in range(20, 280)
    ]
    return [{"person_id": 1, "score_a": 0.5, "score_b": 0.5}, *random_rows]


def _make_delivery_lines(rng: random.Random) -> list[dict]:
    def make_csv_line(respondent_no: int, stray: float) -> str:
        record = _make_interview(rng, HOT, respondent_no, stray)
        buffer = io.StringIO()
        csv.writer(buffer).writerow([record[name] for name in RECORD_SCHEMA])
        return (
            buffer.getvalue()
            .replace("\r", "")
            .replace("\n", "")
            .replace(",nan", ",NaN")
        )

    edge_case_lines = [
        *(
            "",
            HEADER,
            "," * 11,
            "R1,cut",
            "R2" + "," * 12,
            '"",,,,,,,x,,,,',
            'R3,,,,,,,1,"unclosed,3,3,0.5',
        ),
        *(
            'R4,,,,,,,1,mid"quote,3,3,0.5',
            'R5,,,,,,,1,"a"b,3,3,0.5',
            'R6,,,,,,,"1","",3.0,NaN,1e-3',
            " ,,,,,,,,,,,.5",
        ),
        *(
            f"R7,,,,,,,{number},,,,"
            for number in ("1.5", " 1", "+1", "1234567890", "-999999999", "٣", "1.00")
        ),
        *(
            f"R8,,,,,,,,,,,{number}"
            for number in ("41%", "Infinity", "0.5d", "nan", "-2E+2", "0.5 ")
        ),
    ]
    deliveries = {
        1: [HEADER, *(make_csv_line(n % 90, 0.0) for n in range(100))],
        2: [
            "\N{BYTE ORDER MARK}" + HEADER,
            *(make_csv_line(n, 0.3) for n in range(40)),
            *edge_case_lines,
        ],
        3: [HEADER],
        4: [HEADER.upper(), *(make_csv_line(n, 0.0) for n in range(30, 50))],
        5: [make_csv_line(0, 0.0), ""],
    }
    rows = [
        {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "wave_id": HOT,
            "received_at": START + timedelta(delivery_id % 3),
            "raw_line": line,
        }
        for delivery_id, lines in deliveries.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        *rows,
        *rng.sample(rows, 40),
        rows[5] | {"delivery_id": 6, "wave_id": DIRTY},
    ]


def _make_changes(rng: random.Random) -> list[dict]:
    kinds = ["upsert", "upsert", "withdraw", "Upsert"]
    changes = [(DIRTY, rng.randrange(240, 275), rng.choice(kinds)) for _ in range(70)]
    changes += [(WITHDRAWN, n, "withdraw") for n in range(3)] + [
        (NEW, 0, "upsert"),
        (HOT, 1, "note"),
    ]
    rows = [
        _make_interview(rng, wave_id, respondent_no, stray=0.1)
        | {
            "change_id": change_id,
            "change_kind": kind,
            "changed_at": START + timedelta(rng.randrange(3)),
        }
        for change_id, (wave_id, respondent_no, kind) in enumerate(changes)
    ]
    return rows + rng.sample(rows, 10)


def _make_target_bodies() -> list[str | None]:
    valid_json = json.dumps(dict(reversed(SHARES.items())), indent=2)
    return [
        *(
            valid_json,
            f" {json.dumps(SHARES, ensure_ascii=False)}\n",
            valid_json[:-1],
            valid_json[:60],
            valid_json + " x",
            valid_json + valid_json,
        ),
        *(
            None,
            "",
            "null",
            "{}",
            f"[{valid_json}]",
            '{"age": null}',
            '{"age": 1}',
            '{"age": []}',
            "{'age': {'a': 1}}",
        ),
        *(
            f'{{"age": {{"a": {share}}}}}'
            for share in ('"0.5"', '"NaN"', "NaN", "true", "{}", "1", "1e0", "100")
        ),
        '{"z": {}, "Age": {"b": null, "a": 1}, "gender": {"x": -0.5, "y": 1.5}, "\\u00e9": {"": 0.9999995}}',
    ]


def _make_report_bodies() -> list[str | None]:
    support = {"unweighted": 0.3, "weighted": 0.31, "true_pop": 0.33, "moe_95": 0.04}
    valid_json = json.dumps(
        {
            "n": 2**53 + 1,
            "iters": 7,
            "trim_range": [0.3, 3],
            "deff": 1.5,
            "support": support,
        }
    )
    return [
        *(
            valid_json,
            valid_json[:-1],
            valid_json[:50],
            valid_json + "}",
            f"[{valid_json}]",
            None,
            "",
            "null",
            "7",
            '""',
            "{}",
        ),
        '{"deff": 2, "support": {"moe_95": 0.0401}, "notes": {"deff": 9, "list": [1, "}"]}}',
        '{"n": NaN, "iters": NaN, "trim_range": [NaN, 2.5], "deff": 2.0001, "support": NaN, "eff_n": 10}',
        '{"trim_range": NaN, "deff": NaN, "support": {"moe_95": NaN, "weighted": 0.5}, "n_trimmed": 4}',
        '{"trim_range": null, "deff": null, "support": null, "weight_std": 0}',
    ]


def _make_targets() -> list[dict]:
    return [
        {
            "var_name": name,
            "category": category,
            "var_pos": var_pos,
            "cat_pos": cat_pos,
            "pop_share": share,
        }
        for var_pos, (name, shares) in enumerate(SHARES.items())
        for cat_pos, (category, share) in enumerate(shares.items())
    ]


def _make_population(rng: random.Random) -> list[dict]:
    """Generate cells for 40 areas, enough for the margin lookup to use a join. Area 4 has zero population."""
    variables = ("age", "gender", "educ", "income")
    return [
        dict(zip(variables, labels))
        | {"area_id": area, "region": list(SHARES["region"])[area % 4]}
        | {
            "persons": (
                0 if area == 4 else rng.choice([0, 20, 300]) * (100 if area < 4 else 1)
            )
        }
        for area in range(1, 41)
        for labels in itertools.product(*(SHARES[name] for name in variables))
    ]


def _make_coefs() -> list[dict]:
    terms = [
        ("current", "intercept", "age", "65+", 0.3),
        ("current", "old", "age", "65+", -0.7),
        ("current", "old_again", "age", "65+", -0.1),
        ("current", "mid", "income", "$40k–$80k", -0.2),
        ("current", "no_level", "gender", None, 5.0),
        ("current", "not_demographic", "q2_worry", "Housing costs", 5.0),
        ("lean", "nobody", "educ", "Doctorate", 1.0),
        ("legacy", "intercept", None, None, -800.0),
    ]
    return [dict(zip(SCHEMAS["score_coefs"], term)) for term in terms]

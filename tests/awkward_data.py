"""Small input tables covering edge cases. All rows, including the malformed CSV lines, are synthetic."""

import random

from pyspark.sql.types import StringType

from riskweave.sources.schemas import LOG_NAMES, LOG_SCHEMAS, SPLITS

HOT_ACCOUNT = 7
ACCOUNTS = [*range(1, 41), 0, -5, 17520, 2**53 + 1, 2**53 + 2]

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "10",
    "2",
    "7.0.9",
    "null",
    'x,"y"',
    "b`c",
    "é",
    "é",
    "～",
    "\U0001f600",
]
TIMES = ["00:00:00", "09:30:15", "09:59:59", "10:00:00", "23:59:59"]
BAD_TIMES = [
    "",
    "9:30:15",
    "24:00:00",
    "99:99:99",
    "ab:10:20",
    "12:00",
    "12:00:00\n",
    "-1:00:00",
    "１２:00:00",
]
NUMBERS = {
    "day": [1, 7, 8, 14, 15, 21, 22, 30, 0],
    "success": [0.0, 1.0],
    "os": [9, 101, 102, 105, 107, 1000],
    "channel": [-3, 20, 118, 119],
    "trans_amt": [0, -250, 1000, 2**53, 2**53 + 1],
    "bal": [0, 99, 100, -(2**62)],
}


def make_edge_case_log(log_name: str, size: int, seed: int) -> list[dict]:
    """Generate events with a hot account key, many duplicates, invalid times, and both sparse and complete rows."""
    rng = random.Random(seed)
    accounts = rng.sample(ACCOUNTS, 35) + [17520]
    rows = []
    for _ in range(size):
        uid = HOT_ACCOUNT if rng.random() < 1 / 3 else rng.choice(accounts)
        fill_rate = rng.choice([1.0, 0.8, 0.3])
        row = {
            "uid": uid,
            "time": rng.choice(BAD_TIMES if rng.random() < 0.15 else TIMES),
        }
        for field in LOG_SCHEMAS[log_name]:
            if field.name not in row:
                row[field.name] = (
                    rng.choice(_candidate_values(field.name, uid, seed))
                    if rng.random() < fill_rate
                    else None
                )
        rows.append(row)
    null_row = dict.fromkeys(LOG_SCHEMAS[log_name].names) | {"uid": 41, "time": "??"}
    rows += [
        null_row,
        null_row,
        *rng.sample(rows, size // 10),
        *[rows[0]] * (size // 2),
    ]
    rng.shuffle(rows)
    return rows


def _candidate_values(column: str, uid: int, seed: int) -> list:
    if column.startswith("device_code"):
        return [f"d{uid // 2}"] * 20 + [f"d{uid // 2 + 1}"]
    if column in ("ip1", "merchant"):
        return [
            *TEXTS,
            *[f"v{number}" for number in range(seed, seed + 60)],
            "w" * 5000,
        ]
    if column == "geo_code":
        return [f"cell{uid % 3}"]
    return NUMBERS.get(column, TEXTS)


def make_edge_case_lines(log_name: str) -> list[str]:
    """Generate CSV lines: a header, valid records, and one record for each kind of malformed input."""
    schema = LOG_SCHEMAS[log_name]
    defaults = {
        field.name: "x" if isinstance(field.dataType, StringType) else "1"
        for field in schema
    }
    defaults["time"] = "10:00:00"

    def make_line(**overrides: str) -> str:
        return ",".join(overrides.get(name, text) for name, text in defaults.items())

    header = ",".join(schema.names)
    string_cases = ['"a,b"', '"a""b"', '""', '""""', '"NA"', "N/A", " NA", "None"]
    string_cases += ['a"b', '"a"b', '"open', ' "a"', '"a" ', "a\\"]
    numeric_cases = [
        "",
        "nan",
        "-0",
        "007",
        '"5"',
        "+5",
        " 5",
        "5 ",
        "1.0",
        "1.",
        ".5",
        "1e3",
        "-",
        "５",
        "2147483648",
    ]
    return [
        header,
        make_line(),
        make_line(),
        header,
        "",
        " ",
        make_line() + ",",
        make_line()[:-2],
        make_line(device2='"' + 'ab,""' * 3000 + '"'),
        make_line(uid="x", time="bad", day="bad"),
        make_line(time="bad", day="bad"),
        *[make_line(device2=text) for text in string_cases],
        *[make_line(**{schema.names[-1]: text}) for text in string_cases],
        *[
            make_line(uid=text)
            for text in [*numeric_cases, "9223372036854775807", "9223372036854775808"]
        ],
        *[make_line(day=text) for text in numeric_cases],
        *[make_line(success=text, trans_amt=text) for text in numeric_cases],
        *[
            make_line(time=text)
            for text in ["null", '"23:59:59"', "23:60:00", " 10:00:00"]
        ],
        *[make_line(time=text.strip()) for text in BAD_TIMES],
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(0)
    logs = {
        f"{log_name}_{split}": make_edge_case_log(
            log_name, 300, seed=10 * split_index + log_index
        )
        for split_index, split in enumerate(SPLITS)
        for log_index, log_name in enumerate(LOG_NAMES)
    }
    logs["transaction_train"] = [
        row | {"code2": None} for row in logs["transaction_train"]
    ]

    files = {f"{name}_1.csv": make_edge_case_lines(name) for name in LOG_NAMES}
    files |= {
        "operation_2.csv": files["operation_1.csv"][1:3],
        "Operation_3.csv": files["operation_1.csv"][:3],
    }
    lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]

    labels = [
        {"uid": uid, "tag": int(uid % 3 == 0)} for uid in [*ACCOUNTS[4:], 41, 42, 43]
    ]
    scores = [
        {
            "uid": uid,
            "model": model,
            "score": rng.choice([None, 0.0, 0.5, 0.5, 1.0, rng.randrange(1000) / 1000]),
        }
        for model in ("bureau", "Bureau", "../rule book")
        for uid in rng.sample(ACCOUNTS, 38)
    ]
    scores += [
        {"uid": 6, "model": "one class", "score": 0.9},
        {"uid": 6, "model": "silent", "score": None},
    ]
    changes = [
        {
            "change_id": change_id,
            "uid": rng.choice([1, 2, 5, 6, 7, 99]),
            "tag": rng.choice([0, 1, -1, 2, None]),
        }
        for change_id in rng.sample(range(-5, 50), 25)
    ]
    event_scores = [
        {
            "uid": rng.choice(ACCOUNTS),
            "log_name": rng.choice(LOG_NAMES),
            "score": rng.choice([None, 0.2, 0.5, 0.9]),
        }
        for _ in range(900)
    ]
    return logs | {
        "tag_train": labels,
        "scoring_users": [{"uid": uid} for uid in [*ACCOUNTS[:30], 41, 42, 17520, 500]],
        "tag_changes": changes + changes[:5],
        "export_lines": [
            {
                "line_id": line_id,
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
            }
            for line_id, (name, line_no, text) in enumerate(lines)
        ],
        "prior_scores": scores + scores[:20],
        "prior_event_scores": event_scores
        + [{"uid": HOT_ACCOUNT, "log_name": "operation", "score": 0.9}] * 450,
    }

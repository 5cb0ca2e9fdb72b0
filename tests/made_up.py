"""Small test tables covering edge cases. All URLs, numbers and malformed lines are synthetic."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldfit.columns import MEASURES, UNUSED_MEASURES

START_TIME = datetime(2021, 1, 1, tzinfo=timezone.utc)
DAY_COLUMNS = (
    "day_mon",
    "day_tue",
    "day_wed",
    "day_thu",
    "day_fri",
    "day_sat",
    "day_sun",
)
EDGE_CASE_URLS = (
    "https://a.example/with,comma",
    'https://a.example/with"quote,',
    "HTTPS://A.EXAMPLE/UPPER",
    "https://a.example/ë-ヘ",
    "https://a.example/ë-ヘ",
    "https://a.example/back\\slash,\\",
    "https://a.example/" + "long," * 2000,
)


def measures(rng):
    """Generate feature values with collinear day flags, constants and widely varying scales."""
    features = dict(zip(MEASURES, rng.normal(size=len(MEASURES)).tolist()))
    day = rng.integers(7)
    features.update({name: float(i == day) for i, name in enumerate(DAY_COLUMNS)})
    features.update(
        is_weekend=float(day > 4),
        avg_word_length=4.7,
        channel_social=0.0,
        num_videos=float(rng.integers(3)),
        kw_max_max=8e5 + 300 * features["kw_max_max"],
        neg_word_rate=1e-3 * features["neg_word_rate"],
        body_polarity=features["title_words"] + 0.05 * features["body_polarity"],
    )
    return features


def shares(features, rng):
    signal = (
        0.5 * features["title_words"]
        - 0.3 * features["is_weekend"]
        + 0.2 * features["topic_1"]
    )
    return 1 + int(math.exp(7 + signal + 0.6 * rng.normal()))


def make_articles(count=900):
    rng = np.random.default_rng(1)
    rows = []
    for article_id in range(count):
        features = measures(rng)
        published_at = START_TIME + timedelta(hours=5 * article_id)
        rows.append(
            {
                "article_id": article_id,
                "site_id": (1, 1, 1, 2, 2, None, 3, 4 + article_id % 37)[
                    article_id % 8
                ],
                "published_at": None if article_id % 53 == 1 else published_at,
                "loaded_at": published_at
                + timedelta(days=95 if article_id % 29 == 0 else 25),
                "url": f"https://site.example/{article_id}",
                **features,
                "shares": shares(features, rng),
            }
        )
    overrides = [
        *({"url": url} for url in (*EDGE_CASE_URLS, "", " padded ")),
        *({"shares": value} for value in (None, 0, -1, 1, 40_000_000)),
        *({"num_links": value} for value in (None, math.nan, math.inf, -math.inf)),
        {"num_videos": -0.0},
        {"timedelta": None},
        {"kw_min_avg": math.nan},
        {"kw_min_min": 1e12, "title_polarity": None},
        {"channel_social": 1.0},
        {"unique_word_rate": 55.0, "non_stop_word_rate": 60.0},
        {"site_id": 999},
        {"published_at": datetime(2021, 2, 28, 23, 59, 59, 999_999, timezone.utc)},
        {"published_at": datetime(2021, 3, 1, tzinfo=timezone.utc)},
        {"published_at": datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)},
        dict.fromkeys(MEASURES),
    ]
    for row, override in zip(rows[100:], overrides):
        row.update(override)
    # These articles differ only by ID, which produces exact ties in rankings.
    tied_rows = [
        {**rows[7], "article_id": 5000 - i, "shares": 9_000_000} for i in range(12)
    ]
    hot_key_rows = [{**rows[9], "article_id": 6000, "site_id": 998}] * (count // 2)
    rows += tied_rows + tied_rows[:2] + rows[:20] + hot_key_rows
    return [rows[i] for i in rng.permutation(len(rows))]


def deliveries():
    rng = np.random.default_rng(2)
    rows = []
    for i in range(150):
        article_index, revision = i % 60, i // 60
        published_at = START_TIME + timedelta(
            days=800, hours=3 * article_index + 30 * revision * (article_index % 3 == 0)
        )
        rows.append(
            {
                "delivery_id": 1000 - i,
                "article_id": 10_000 + article_index,
                "site_id": None if i % 9 == 0 else 1,
                "published_at": None if i % 17 == 0 else published_at,
                "edited_at": START_TIME
                + timedelta(days=801, hours=revision * (article_index % 4)),
                "arrived_at": START_TIME + timedelta(days=802 + int(rng.integers(14))),
                "url": f"https://new.example/{article_index}",
                **measures(rng),
                **(
                    {"topic_0": (None, math.nan, math.inf)[i % 3]}
                    if i % 11 == 0
                    else {}
                ),
                **({"avg_word_length": 9.0, "body_words": 80.0} if i % 25 == 0 else {}),
            }
        )
    return rows + rows[:10] + [rows[70]] * 80


def make_readings():
    rng = np.random.default_rng(3)
    article_ids = [*range(0, 130), *range(10_000, 10_050), 6000, 777_777]
    rows = [
        {
            "reading_id": reading_id,
            "article_id": (
                10_001 if reading_id % 3 == 0 else int(rng.choice(article_ids))
            ),
            "read_at": START_TIME + timedelta(days=800 + int(rng.integers(5))),
            "arrived_at": START_TIME + timedelta(days=805 + int(rng.integers(20))),
            "shares": (None, 0, -1, *rng.integers(1, 9000, 4).tolist())[reading_id % 7],
        }
        for reading_id in range(900)
    ]
    return rows + rows[:30]


def make_csv_header(label_column, separator=", "):
    return separator.join(["url", *MEASURES, label_column])


def make_csv_line(url, fields, separator=", "):
    if "," in url or '"' in url:
        url = '"' + url.replace('"', '""') + '"'
    return separator.join([url, *map(str, fields)])


def make_valid_lines(label_column, count, seed, separator=", ", urls=()):
    rng = np.random.default_rng(seed)
    lines = []
    for url in (*urls, *(f"https://csv.example/{seed}/{i}" for i in range(count))):
        features = measures(rng)
        share_count = shares(features, rng)
        label = share_count if label_column == "shares" else math.log(share_count)
        lines.append(make_csv_line(url, [*features.values(), label], separator))
    return lines


def make_edge_case_lines(label_column):
    """Return deliberately malformed CSV lines along with unusual but valid ones."""
    url, *fields = make_valid_lines(label_column, 1, seed=9, separator=",")[0].split(
        ","
    )

    def replace_field(index, text):
        return make_csv_line(
            f"{url}/{index}/{len(text)}",
            [*fields[:index], text, *fields[index + 1 :]],
            ",",
        )

    texts = ("", "  ", "n/a", "?", "null", "NaN", "1.2.3")
    texts += ("1d", "2F", "0x1p3", "1e999", "\t1", "1 2")
    numeric_edge_cases = (
        "3.04600E+00",
        "+1",
        ".5",
        "2.",
        " -1e-2 ",
        '"1.5"',
        "e",
        "-",
        "١",
        "inf",
    )
    return [
        *(replace_field(2, text) for text in texts + numeric_edge_cases),
        *(replace_field(59, text) for text in ("-Infinity", "0", "-1", "")),
        *(
            "",
            "   ",
            ",",
            "url",
            '"cut off, inside',
            url,
            make_csv_header(label_column),
            make_csv_header(label_column, ","),
        ),
        make_csv_line("", fields),
        make_csv_line("  ", fields),
        make_csv_line(" padded ", fields),
        make_csv_line(url, fields[:30]),
        make_csv_line(url, [*fields, 1]),
        make_csv_line(url, ["", "?", *fields[2:]]),
    ]


def csv_files(label_column):
    """Return a mapping from file ID to CSV lines."""
    valid_lines = make_valid_lines(label_column, 220, seed=4, urls=EDGE_CASE_URLS)
    return {
        1: [
            make_csv_header(label_column),
            *valid_lines[:50],
            *make_edge_case_lines(label_column),
            *valid_lines[50:],
            *valid_lines[:5],
        ],
        2: [
            make_csv_header(label_column, ","),
            *make_valid_lines(label_column, 60, seed=5, separator=","),
        ],
        3: [
            make_csv_header("shares, nl_shares"),
            *(f"{line}, 7.5" for line in make_valid_lines(label_column, 4, 6)),
        ],
        4: [make_csv_header(label_column)],
        5: [
            "url, a,b,c,d,e,f,g,URL,b",
            'u,1,2147483648,9223372036854775808, 4,NaN,, ,"5",x',
            "u,-7,1,1,4,-Infinity,,1,+6,1",
            "url,a,b,c,d,e,f,g,h,i",
            "u,short",
        ],
        6: [""],
        12_000_000_000: [make_csv_header(label_column), *[valid_lines[60]] * 150],
    }


def write_csv_files(output_dir, label_column):
    """Write ``csv_files`` to a new directory, using CRLF line endings for one file."""
    output_dir.mkdir()
    for file_id, lines in csv_files(label_column).items():
        line_ending = "\r\n" if file_id == 2 else "\n"
        (output_dir / f"{file_id}.csv").write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(output_dir)


def make_line_archive(label_column):
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in csv_files(label_column).items()
        for line_no, line in enumerate(lines, 1)
    ]
    headerless_rows = [
        {
            "file_id": 7,
            "line_no": 2,
            "line": make_valid_lines(label_column, 1, seed=7)[0],
        }
    ]
    return headerless_rows + rows[::-1]


def make_mixed_archive():
    """Build a CSV line archive with shuffled columns, some malformed records and invalid files."""
    rng = np.random.default_rng(8)
    layouts = {
        1: ["url", *MEASURES, "shares"],
        2: ["url", *MEASURES, "nl_shares", "desk", "num_comments"],
        3: [*MEASURES, "shares", "nl_shares"],
        4: [*MEASURES[:-1], "title.words", "nl_shares"],
        5: ["url", *MEASURES, "nl_shares", "topic_0"],
        6: ["url", *MEASURES, "SHARES"],
    }
    rows = []
    for file_id, layout in layouts.items():
        columns, separator = rng.permutation(layout).tolist(), (",", ", ")[file_id % 2]
        lines = [separator.join(columns)]
        for i in range(60):
            record = measures(rng)
            share_count = shares(record, rng)
            record |= {"url": f'"https://mixed.example/Ë,{i}"', "desk": '"news, local"'}
            record |= {"shares": share_count, "nl_shares": math.log(share_count)}
            invalid_fields = [
                ("url", ""),
                ("shares", 0),
                ("nl_shares", "-Infinity"),
                ("num_links", "n/a"),
            ]
            record |= invalid_fields[i : i + 1]
            lines.append(separator.join(str(record.get(name, 1)) for name in columns))
        lines += [lines[0], lines[9], lines[9][:50], ""]
        rows += [
            dict(file_id=file_id, line_no=line_no, line=line)
            for line_no, line in enumerate(lines, 1)
        ]
    return rows[::-1]


def run_configs():
    default_drop_columns = ["url", *(f" {name}" for name in UNUSED_MEASURES)]
    configs = [
        (False, False, 3, default_drop_columns),
        (
            True,
            None,
            0,
            [
                *default_drop_columns,
                "IS_WEEKEND ",
                "no_such_column",
                None,
                " timedelta",
            ],
        ),
        (None, True, None, None),
        (False, True, 59, []),
        (True, True, 0, default_drop_columns),
        (True, True, 56, default_drop_columns),
        (None, None, None, list(MEASURES)),
        (None, True, 1, list(MEASURES[1:])),
    ]
    columns = ("config_id", "do_scale", "do_pca", "pca_k", "drop_columns")
    return [
        dict(zip(columns, (config_id, *config)))
        for config_id, config in enumerate(configs, 1)
    ]


def write_tables(output_dir):
    sites = [
        {"site_id": site_id, "host": f"s{site_id}.example", "title": f"S{site_id}"}
        for site_id in range(1, 60)
    ]
    tables = {
        "articles": make_articles(),
        "incoming_articles": deliveries(),
        "share_readings": make_readings(),
        "labelled_csv_lines": make_line_archive("nl_shares"),
        "raw_csv_lines": make_line_archive("shares"),
        "mixed_csv_lines": make_mixed_archive(),
        "sites": sites,
        "run_configs": run_configs(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        (output_dir / f"{name}.parquet").mkdir()
        rows_per_file = math.ceil(len(rows) / 3)
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)

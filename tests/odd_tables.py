"""Small input tables covering edge cases. All text, including malformed text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
NUMBER = pa.float64()
TIME = pa.timestamp("us", "UTC")
VECTOR = pa.list_(pa.float64())
COLUMNS = {
    "blog_files": {"file_path": TEXT, "modified_at": TIME, "content": pa.binary()},
    "blog_corpus": {"file_name": TEXT, "content": TEXT},
    "post_feed": dict(
        post_id=ID, blog_id=ID, posted_at=TIME, received_at=TIME, body=TEXT
    ),
    "pair_requests": {"request_id": ID, "word_a": TEXT, "word_b": TEXT},
    "documents": {"doc_id": ID, "text": TEXT, "lang": TEXT, "source": TEXT},
    "feature_points": {
        "point_id": ID,
        "source_id": ID,
        "observed_at": TIME,
        "features": VECTOR,
    },
    "plane_points": {"point_id": ID, "x": NUMBER, "y": NUMBER},
    "start_centers": {"cluster_id": ID, "center": VECTOR},
    "trial_centers": {"center_id": ID, "trial_id": ID, "center": VECTOR},
    "embeddings": {
        "vec_id": ID,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

MONDAY = datetime(2022, 1, 3, tzinfo=timezone.utc)
COMMON_WORDS = "the a The 007 7 null NaN 1e5".split()
TOPIC_WORDS = {
    "Birds": "owl hen wren nest egg wing beak song".split(),
    "Boats": "mast keel oar sail hull deck tide rope".split(),
    "Bread": "rye loaf oven crust yeast dough flour salt".split(),
}
EDGE_CASE_TEXTS = [
    "",
    " \r\n\t ",
    "...",
    ".owl..hen..",
    "owl. .",
    "don't (stop) well-known caf\xe9 \xe9lan x\xa0y",
    "one\ntwo \x00three \x7ffour \x85five",
    "mast.keel oar?sail 3.14 &amp; <b>rye</b>",
]


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write each input table to Parquet (empty if no rows are given) and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_blog_xml(*posts: str, date: str = "03,May,2021") -> str:
    entries = "".join(
        f"<date>{date}</date>\r\n<post>\r\n\t{post}\r\n</post>\r\n" for post in posts
    )
    return f"<Blog>\r\n{entries}</Blog>"


def _generate_post(rng: random.Random, topic: str) -> str:
    words = COMMON_WORDS + 2 * TOPIC_WORDS[topic]
    sentences = (
        rng.choices(words, k=rng.randint(1, 7)) for _ in range(rng.randint(1, 3))
    )
    return ". ".join(map(" ".join, sentences))


def _generate_corpus(rng: random.Random) -> list[tuple]:
    files = {}
    for blog_id, topic in enumerate(4 * list(TOPIC_WORDS)):
        label = topic if blog_id < 9 else "Unknown"
        posts = [_generate_post(rng, topic) for _ in range(9)]
        files[f"{blog_id}.f.2{blog_id}.{label}.Hare.xml"] = make_blog_xml(*posts)
    dates = [
        ",,",
        "31,April,2021",
        "29,February,2020",
        "3,May,2021",
        "03,mai,2021",
        "01,May,1899",
    ]
    files.update(
        {
            "empty": "",
            "no posts.xml": "<Blog><POST>owl</POST><post id=1>hen</Blog>",
            "20.m.1234.Birds.Lynx.xml": make_blog_xml(*EDGE_CASE_TEXTS),
            "21..x..Lynx.": "</post><post>owl <post> hen</post></post><post>rye</post><post>cut",
            "22.m.7.Boats.Lynx.xml": "".join(
                make_blog_xml("keel", date=date) for date in dates
            ),
            "23.m.33.Bread.Lynx.xml": (
                "<date>01,May,2021</date><date>02,May,2021</date></post>"
                "<post>rye <date>04,May,2021</date></post><post>loaf</post>"
                "<date>05,May,2021\n</date><post>\U0001f35e oven</post>"
            ),
            "strangers.xml": make_blog_xml("quux zork"),
            "copies.xml": make_blog_xml(*60 * ["bye for now friends"]),
            "long.xml": make_blog_xml(
                " ".join(f"w{n}{'.' * (n % 4 == 0)}" for n in range(300))
            ),
        }
    )
    return list(files.items())


def _generate_blog_files(rng: random.Random, corpus: list[tuple]) -> list[tuple]:
    (
        (unchanged_path, unchanged_text),
        (appended_path, original_text),
        (emptied_path, _),
    ) = corpus[:3]
    texts = {
        unchanged_path: unchanged_text,
        appended_path: original_text + make_blog_xml("new mast words"),
        emptied_path: "",
        "strangers.xml": make_blog_xml("zork"),
        "EMPTY": "",
        "_hidden.xml": make_blog_xml(_generate_post(rng, "Birds")),
        ".draft": make_blog_xml("caf\xe9 owl"),
        "..draft.crc": make_blog_xml("no checksum"),
        "old%20blog+notes (2) [a]:{b}.XML": "\xef\xbb\xbf"
        + make_blog_xml(*EDGE_CASE_TEXTS),
        "junk.gz": "".join(map(chr, range(256))),
        f"year=2021/{unchanged_path}": make_blog_xml("never read"),
    }
    return [(path, MONDAY, text.encode("latin-1")) for path, text in texts.items()]


def _generate_post_feed(rng: random.Random) -> list[tuple]:
    bodies = [_generate_post(rng, rng.choice(list(TOPIC_WORDS))) for _ in range(150)]
    delays = [timedelta(hours=hours) for hours in (-1, 0, 1, 48)] + [timedelta(2, 0, 1)]
    rows = []
    for post_id, body in enumerate(
        [*bodies, *EDGE_CASE_TEXTS, None, *30 * ["bye for now"]]
    ):
        posted_at = MONDAY + timedelta(
            days=rng.choice([0, 7, 21, 22]), seconds=rng.choice([-1, 0])
        )
        blog_id = rng.choice([-(2**63), 1, 1, 2])
        row = (post_id, blog_id, posted_at, posted_at + rng.choice(delays), body)
        rows += rng.choice([1, 1, 3]) * [
            row if post_id % 17 else (*row[:2], None, *row[3:])
        ]
    return rows + 100 * [rows[5]]


def _make_invalid_vectors(n_dims: int) -> list[list | None]:
    padding = (n_dims - 2) * [1.0]
    ends = [
        (None, 1.0),
        (math.nan, None),
        (math.nan, 1.0),
        (1.0, math.inf),
        (-math.inf, 1.0),
    ]
    malformed = [None, [], padding, [None, *padding, 1.0, 1.0]]
    return malformed + [[first, *padding, last] for first, last in ends]


def _generate_vectors(rng: random.Random, n: int, n_dims: int) -> list[list | None]:
    """Generate three clusters, duplicates, a zero vector, an outlier and invalid vectors."""
    means = [[rng.uniform(-9, 9) for _ in range(n_dims - 1)] for _ in range(3)]
    valid = [[rng.gauss(x, 2) for x in rng.choice(means)] + [0.0] for _ in range(n)]
    vectors = [
        *valid,
        *n // 2 * [valid[0]],
        n_dims * [0.0],
        (n_dims - 1) * [500.0] + [0.0],
    ]
    vectors += _make_invalid_vectors(n_dims)
    rng.shuffle(vectors)
    return vectors


def _generate_point_tables(rng: random.Random) -> dict[str, list[tuple]]:
    features = _generate_vectors(rng, 120, 12)
    timestamps = [None, *(MONDAY + timedelta(hours=hours) for hours in (-1, 0, 23, 72))]
    points = [
        (i - 50, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice(timestamps), vector)
        for i, vector in enumerate(features)
    ]
    duplicate = 11 * [2.0] + [0.0]
    points += [
        (900, 8, MONDAY, duplicate),
        (901, 9, MONDAY, duplicate),
        (902, 9, MONDAY, duplicate),
    ]
    candidates = [[rng.uniform(-9, 9) for _ in range(12)] for _ in range(6)]
    plane = [(rng.gauss(x, 1), rng.gauss(0, 1)) for x in 40 * [0] + 20 * [9]] + 30 * [
        (0.0, 0.0)
    ]
    plane += [(None, 1.0), (1.0, math.nan), (math.inf, 1.0), (1.0, -math.inf)]
    pair = candidates[:2]
    trials = {7: pair, 3: pair, 5: candidates[2:4], 4: [*pair, pair[0]], 9: [[]]}
    trial_centers = [
        (trial, center) for trial, centers in trials.items() for center in centers
    ]
    return {
        "feature_points": points,
        "plane_points": [(i, *xy) for i, xy in enumerate(plane)],
        "start_centers": list(
            zip(
                [40, -3, 7, 2**40, 5, 6],
                [*candidates[:3], candidates[0], 12 * [-9e3], [1.0]],
            )
        ),
        "trial_centers": [(-i, *row) for i, row in enumerate(trial_centers)],
        "embeddings": [
            (i, vector, rng.choice([None, 0, 1, 2]))
            for i, vector in enumerate(_generate_vectors(rng, 60, 64))
        ],
    }


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    corpus = _generate_corpus(rng)
    request_words = [
        None,
        "",
        " owl",
        "Owl",
        "owl",
        "hen",
        "the",
        "w1",
        "w299",
        "zork",
        "unheard",
    ]
    pairs = [(a, b) for a in request_words for b in request_words] + 60 * [
        ("owl", "the")
    ]
    documents = (
        [_generate_post(rng, "Birds") for _ in range(60)] + EDGE_CASE_TEXTS + [None]
    )
    documents += 20 * ["\xc9lan \xe9lan CAF\xc9 café! Дом 二\xb2? <post>x"]
    return {
        "blog_corpus": corpus,
        "blog_files": _generate_blog_files(rng, corpus),
        "post_feed": _generate_post_feed(rng),
        "pair_requests": [(request_id, *pair) for request_id, pair in enumerate(pairs)],
        "documents": [
            (n, text, rng.choice([None, "en"]), "web")
            for n, text in enumerate(documents)
        ],
        **_generate_point_tables(rng),
    }


def make_degenerate_rows() -> dict[str, list[tuple]]:
    """Build rows with no valid initial center and a corpus where some words occur in every unit."""
    posts = [f"all every w{n % 3} v{n % 2}" for n in range(24)]
    return {
        **make_edge_case_rows(),
        "blog_corpus": [("same.xml", make_blog_xml(*posts))],
        "pair_requests": [(1, "all", "every"), (2, "w0", "all"), (3, "w0", "w1")],
        "start_centers": [(1, [1.0])],
    }

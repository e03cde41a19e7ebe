"""Small input tables covering edge cases. All text, including the corrupt lines and frames, is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfkin.sources.tables import SCHEMAS
from tests.support import timestamp_at

Tables = dict[str, list[tuple]]

BOOK_IDS = [-(2**63), -5, 0, *range(1, 120), 2**40, 2**63 - 1]
WORDS = "Space фантастика КЛАССИКА или и drama sci-fi mp3player x 1984 a²b ½½ 東京 éte 📚 snake_case 𐐨𐐩".split()
TITLES = [
    "Dune",
    " padded ",
    "",
    "N/A",
    "a;b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    None,
]
RATINGS = [
    *map(float, range(11)),
    0.0,
    -0.0,
    -1.0,
    -7.0,
    2.5,
    1 / 3,
    40.0,
    None,
    float("nan"),
    float("inf"),
]
ID_TEXTS = [
    "12.0",
    "+12",
    "-5",
    "007",
    " 3 ",
    "#12",
    "1e2",
    "12.00",
    "٣",
    "9" * 22,
    "9223372036854775807",
    "",
    "NA",
]
RATING_TEXTS = [
    "7",
    "8.0",
    ".5",
    "5.",
    "-1",
    "+2e0",
    "0",
    "-0",
    " 9 ",
    "7,5",
    "6d",
    "inf",
    "NaN",
    "1e999",
    "0x1p3",
    "",
]
FIELD_TEXTS = [
    "plain",
    " spaced ",
    '"a;b"',
    '"say ""hi"""',
    '""',
    '"NA"',
    'mid"dle',
    "a\\",
    '"open',
    '"shut"x',
    "null",
]
BAD_BODIES = [
    None,
    "",
    "E{}",
    "E{a=1",
    "a=1}",
    "}E{a=1}",
    "E{a=1=2}",
    "E{a=1, b}",
    "E{a=1, }",
    "E{=}",
    "E{{a=1}}",
]
FORM_TEXTS = [
    "0",
    "1",
    "3",
    "9",
    "10",
    "500",
    "-2",
    "-97",
    "-500",
    " +4\t",
    "\xa07",
    "5.0",
    "",
    None,
    "-" + str(2**63),
]


def write_file(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, tables: Tables) -> str:
    """Write every input table as a folder of two Parquet files. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        for part in range(2):
            write_file(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::2],
            )
    return str(folder)


def make_frame(
    seq: int,
    queue: str,
    body: str | None,
    minute: float | None = None,
    message_id: str | None = None,
) -> tuple:
    timestamp = timestamp_at(seq if minute is None else minute)
    return (seq, queue, "message", message_id, timestamp, timestamp, None, body)


def make_element_frame(
    seq: int, book_id: int, title: str, tags: str, **kwargs
) -> tuple:
    return make_frame(
        seq,
        "element",
        f"E{{element={book_id}, name={title}, tagsString={tags}}}",
        **kwargs,
    )


def make_activity_frame(
    seq: int, book_id: int, user_id: int, rating: float, **kwargs
) -> tuple:
    return make_frame(
        seq,
        "activities",
        f"A{{element={book_id}, userId={user_id}, weight={rating}}}",
        **kwargs,
    )


def make_single_row_tables() -> Tables:
    """Build tables for single-book models, in which the book is known but has no neighbors."""
    return {
        "books": [(1, 1, "Alone", "space")],
        "ratings": [(1, 1, 1, 5.0, None)],
        "book_lines": [(1, "a.csv", 2, "1;Alone;space")],
        "rating_lines": [(1, "a.csv", 2, "1;1;5")],
        "broker_frames": [make_activity_frame(1, 1, 2, 4)],
        "rec_requests": [
            (1, "content_filter", "1", "5", timestamp_at(0)),
            (2, "knn_recommender", "1", "5", timestamp_at(0)),
        ],
        "service_calls": [(1, "message_checker", None, timestamp_at(5))],
    }


def make_edge_case_tables(seed: int = 1) -> Tables:
    """Build random, skewed tables: a third of the rows share one book or user, and most values are edge cases."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_book_id() -> int | None:
        return 7 if rng.random() < 1 / 3 else choice([*BOOK_IDS, None])

    def random_user_id() -> int | None:
        return 3 if rng.random() < 1 / 3 else choice([*range(-2, 60), 2**62, None])

    def random_tags() -> str:
        words = rng.choices(WORDS, k=rng.randrange(7))
        return (
            "space,drama,classic"
            if rng.random() < 1 / 3
            else choice([",", " ", "  ,", "\t"]).join(words)
        )

    def random_id_text() -> str:
        return choice(ID_TEXTS) if rng.random() < 0.2 else str(rng.randrange(90, 150))

    def add_seq(rows: list[tuple], start: int) -> list[tuple]:
        return [(start + 3 * i, *row) for i, row in enumerate(rows)]

    def make_csv_lines(records: list[list[str]]) -> list[tuple]:
        lines = [
            ";".join([*fields, ""][: choice([0, 1, 2, 9, *[len(fields)] * 12])])
            for fields in records
        ] + [" \t"]
        return add_seq(
            [(f"file {i // 70}.csv", i % 70 + 1, line) for i, line in enumerate(lines)],
            1,
        )

    def random_frame(i: int) -> tuple:
        queue = choice(
            [
                "element",
                "element",
                "activities",
                "activities",
                "activities",
                "elsewhere",
            ]
        )
        quote = choice(["", '"', '""'])
        fields = [
            f"element={random_id_text()}",
            f"name={choice(['New', '', 'null', ' Old '])}",
            f"userId={random_user_id()}",
        ]
        fields += [
            f"tagsString={quote}{random_tags()}{quote}",
            f"\xa0weight = {choice(RATING_TEXTS)}\n",
            "Element=1",
        ]
        fields = rng.sample(fields, choice([4, 6, 6, 6])) + [
            f"element={random_id_text()}"
        ] * choice([0, 0, 1])
        body = (
            choice(BAD_BODIES)
            if rng.random() < 0.1
            else f" M{{{', '.join(fields)}}}{choice(['', 'tail}'])}"
        )
        received_minute = i // 3 * 30 - choice([0, 0, 0, 600])
        sent_at = choice(
            [
                None,
                timestamp_at(received_minute + 1),
                timestamp_at(received_minute - 10),
                timestamp_at(received_minute - 11),
                timestamp_at(received_minute - 4000),
            ]
        )
        headers = choice(
            [
                None,
                [],
                [("redelivered", "true")],
                [("redelivered", "True"), None, (None, None)],
            ]
        )
        message_id = choice([None, "hot", "Hot", f"id-{i}", f"id-{i // 2}"])
        return (
            queue,
            choice(["message"] * 15 + ["error"]),
            message_id,
            sent_at,
            timestamp_at(received_minute),
            headers,
            body,
        )

    books = [
        (random_book_id(), choice(TITLES), choice([None, "N/A", *[random_tags()] * 12]))
        for _ in range(500)
    ]
    ratings = [
        (
            random_book_id(),
            random_user_id(),
            choice(RATINGS),
            choice(["reading", *TITLES]),
        )
        for _ in range(1200)
    ]
    routes = ["content_filter"] * 4 + ["knn_recommender"] * 4 + ["Content_Filter"]
    requests = [
        (
            n,
            choice(routes),
            choice([random_id_text(), str(random_book_id())]),
            choice(FORM_TEXTS),
            timestamp_at(n * 15),
        )
        for n in range(400)
    ]
    call_routes = ["message_checker", "csv_updater", "model_updater", "other"]
    clean_up_values = ["true", "True", "1", None]
    return {
        "books": add_seq(books, -400),
        "ratings": add_seq(ratings, 2**62),
        "book_lines": make_csv_lines(
            [[random_id_text(), choice(FIELD_TEXTS), random_tags()] for _ in range(200)]
        ),
        "rating_lines": make_csv_lines(
            [
                [
                    random_id_text(),
                    str(random_user_id()),
                    choice(RATING_TEXTS),
                    choice(FIELD_TEXTS),
                ]
                for _ in range(400)
            ]
        ),
        "broker_frames": add_seq([random_frame(i) for i in range(600)], -50),
        "rec_requests": requests + requests[::7] + [requests[0]] * 100,
        "service_calls": [
            (
                n,
                choice(call_routes),
                choice(clean_up_values),
                timestamp_at(choice(range(0, 5400, 300))),
            )
            for n in range(50)
        ],
    }

"""Small synthetic test dataset covering edge cases: nulls, duplicates, ties and malformed values."""

import csv
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import encode_png
from triptych.films.dumps import DUMPS
from triptych.plans.films import DEFAULT_DIRECTOR

NULL_VALUES = [None, "", "\\N"]
EDGE_CASE_TEXTS = [
    '"Open quote',
    'A "quoted", one',
    "back\\Nslash\\",
    " padded ",
    "NULL",
    "NA",
    "Ёлка 木",
    "#1",
    " ",
    '""',
]
PHRASES = {
    "en": "the weather is nice and the children are playing with their friends",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden",
    "fr": "il fait très beau et les enfants jouent avec leurs amis",
}


def make_film_dumps():
    choice = random.Random(1).choice
    titles = [f"tt{i}" for i in range(95, 135)]
    people = [DEFAULT_DIRECTOR] * 5 + [f"nm{i}" for i in range(5, 17)]
    genres = ["Comedy"] * 6 + [
        "Drama",
        "Drama",
        "comedy",
        " Comedy",
        "",
        " ",
        "\\N",
        "a/b=c:%20",
        "007",
        "NULL",
    ]
    ratings = [
        "7",
        "10.0",
        "10",
        " 4.0 ",
        "3.95",
        "3.94",
        "7,5",
        "n/a",
        "100",
        "12.5",
        "-1",
        "0.4",
        "8.1",
        *NULL_VALUES,
    ]
    votes = [
        "0",
        "10",
        "10",
        "+25",
        " 7 ",
        "2147483647",
        "99999999999",
        "1,204",
        "12k",
        "3.5",
        *NULL_VALUES,
    ]
    categories = [
        "actor",
        "actor",
        "actress",
        "self",
        "director",
        "director",
        "writer",
        "Actor",
        *NULL_VALUES,
    ]
    regions = ["RU", "RU", "US", "ru", "RU ", *NULL_VALUES]
    orderings = ["1", "02", " 3", "1st", *NULL_VALUES]

    def random_text():
        return choice(EDGE_CASE_TEXTS + NULL_VALUES)

    def random_list_field(items):
        return choice(
            [
                ",".join(choice(items) for _ in range(size))
                for size in (1, 1, 2, 2, 3, 4)
            ]
            + [choice(NULL_VALUES)]
        )

    akas = [
        (choice(titles), "1", random_text(), choice(regions), random_text(), "0")
        for _ in range(120)
    ]
    credits = [
        (
            choice(titles),
            choice(orderings),
            choice(people + NULL_VALUES),
            choice(categories),
            random_text(),
            random_text(),
        )
        for _ in range(220)
    ]
    return {
        "title_basics": [
            (title, "movie", random_text(), "1999", None, random_list_field(genres))
            for title in titles[:-3]
        ],
        "title_ratings": [
            (title, choice(ratings), choice(votes)) for title in titles[5:]
        ],
        "title_crew": [
            (
                title,
                random_list_field([*people, "", " nm5"]),
                random_list_field([*people, ""]),
            )
            for title in titles[1:]
        ],
        "name_basics": [
            (person, choice(["Ann", "Ann", None]), None, "", "\\N")
            for person in people[4:-2]
        ],
        "title_akas": akas + akas[:9] + akas[:2],
        "title_principals": credits + credits[:15],
    }


def make_posts():
    """Return train and test rows. Some IDs occur in both splits, and many posts share a channel and timestamp."""
    choice = random.Random(2).choice
    texts = [
        None,
        "",
        " ",
        "nan",
        "HTTP www",
        "xhttpx",
        "👩‍🚀 é",
        "Ёлка и сосна",
        "a\tb\nc",
        *PHRASES.values(),
    ]
    days = [
        datetime(2023, 10, 20) + timedelta(days=day)
        for day in (0, 1, 2, 9, 13, 14, 40, 44, 45, 72)
    ]
    timestamps = [
        day + timedelta(seconds=seconds)
        for day in days
        for seconds in (0, 0, 9000.5, 86399)
    ] + [None] * 2

    def make_post(post_id):
        return (
            post_id,
            choice([9, 9, 9, 9, 10, 10, -1, 100, 7, None]),
            choice(timestamps),
            choice(texts),
        )

    train = [
        (*make_post(post_id), choice([None, 0, -1, -100, -101, 3, 20, 150, 999, 10**6]))
        for post_id in range(160)
    ]
    test = [make_post(post_id) for post_id in range(150, 190)] + [
        (190, 11, days[0], "new"),
        train[0][:4],
        train[1][:4],
    ]
    return train + train[:12] + [train[3]] * 40, test + test[:4]


CHANNELS = [
    (9, "a", False, 500, 40),
    (10, None, True, 7, 0),
    (-1, "c", None, None, 3),
    (100, "d", True, 9, None),
]


def vectors():
    """Return embeddings on a coarse grid to force distance ties, with duplicates, zero vectors and singleton labels."""
    rng = np.random.default_rng(3)
    points = np.zeros((90, 512), np.float32)
    points[:, :3] = rng.integers(0, 5, (90, 3))
    points[:, 3] = 7
    points[60:80], points[80:84] = points[0], 0
    labels = [*rng.choice([5, 5, 5, 6, 7, 8, 9, 10, -2], 86), 100, 101, 102, 103]
    ids = rng.permutation(400)[:90] - 20
    return [
        (int(vec_id), "val" if i % 2 else "train", int(label), point.tolist())
        for i, (vec_id, label, point) in enumerate(zip(ids, labels, points))
    ]


def make_image_pixels():
    """Return pixel arrays by file name, covering every colour type and some sizes smaller than the model's grid."""
    rng = np.random.default_rng(4)
    shapes = [(6, 5, 3)] * 6 + [(1, 2, 3), (3, 9, 1), (7, 4, 4), (5, 5, 2)]
    images = {
        f"{i}.png": rng.integers(0, 256, shape, np.uint8)
        for i, shape in enumerate(shapes)
    }
    hidden_images = {"_DSC1.png": images["2.png"], ".b.png": images["3.png"]}
    return (
        images
        | {'a b+c%20,"d".png': images["0.png"], "unlisted.png": images["1.png"]}
        | hidden_images
    )


def image_files():
    valid_files = {
        name: encode_png(pixels, len(name))
        for name, pixels in make_image_pixels().items()
    }
    corrupt_files = {
        "null.png": None,
        "empty.png": b"",
        "cut.png": valid_files["0.png"][:80],
        "page.png": b"<html>gone</html>",
    }
    return list((valid_files | corrupt_files).items())


def image_manifest():
    names = [name for name, _ in image_files() if name != "unlisted.png"]
    names += [
        "0.png",
        "3.png",
        "3.png",
        "0.PNG",
        "1.png ",
        "../images/2.png",
        "gone.png",
        None,
    ]
    labels = [None if i == 4 else i % 4 for i in range(len(names))]
    return [
        (3 * i, "val" if i % 3 else "train", name, labels[i])
        for i, name in enumerate(names)
    ]


def make_documents():
    labelled = [
        (text * repeats, lang)
        for repeats in range(1, 8)
        for lang, text in PHRASES.items()
    ]
    edge_cases = [(None, "en"), ("", "xx"), ("no label", None), ("12345", "de")]
    return [
        (doc_id, text, lang)
        for doc_id, (text, lang) in enumerate(labelled + edge_cases)
    ]


def write_tables(output_dir, filter_rows=lambda name, rows: rows):
    int_type, string_type = pa.int64(), pa.string()
    post_schema = {
        "id": int_type,
        "channel_id": int_type,
        "date": pa.timestamp("us"),
        "text": string_type,
    }
    channel_schema = {
        "channel_id": int_type,
        "title": string_type,
        "is_private": pa.bool_(),
        "post_count": int_type,
        "user_count": int_type,
    }
    embedding_schema = {
        "vec_id": int_type,
        "split": string_type,
        "label": int_type,
        "embedding": pa.list_(pa.float32()),
    }
    train, test = make_posts()
    tables = {
        f"{name}_csv": (dict.fromkeys(DUMPS[name].columns, string_type), rows)
        for name, rows in make_film_dumps().items()
    }
    tables |= {
        "posts_train": (post_schema | {"views": int_type}, train),
        "posts_test": (post_schema, test),
        "channels": (channel_schema, CHANNELS),
        "documents": (
            {"doc_id": int_type, "text": string_type, "lang": string_type},
            make_documents(),
        ),
        "image_manifest": (
            {
                "sample_id": int_type,
                "split": string_type,
                "image": string_type,
                "label": int_type,
            },
            image_manifest(),
        ),
        "image_files": ({"image": string_type, "content": pa.binary()}, image_files()),
        "image_embeddings": (embedding_schema, vectors()),
    }
    for name, (columns, rows) in tables.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in filter_rows(name, rows)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )


def write_dumps(output_dir):
    """Write the film dumps as TSV files."""
    for name, rows in make_film_dumps().items():
        (output_dir / f"{name}_csv").mkdir(parents=True)
        (output_dir / f"{name}_csv/dump.tsv").write_text(
            to_tsv(DUMPS[name].columns, rows)
        )


def to_tsv(columns, rows):
    return "".join(
        "\t".join(field or "" for field in row) + "\n" for row in [columns, *rows]
    )


def write_image_dataset(output_dir, has_ids=True):
    """Write a directory of images and one CSV manifest per split."""
    (output_dir / "images").mkdir(parents=True)
    for name, content in image_files():
        (output_dir / "images" / name).write_bytes(content or b"")
    for split in ("train", "val"):
        rows = [
            (sample_id, name, label)
            for sample_id, sample_split, name, label in image_manifest()
            if sample_split == split
        ]
        with open(output_dir / f"{split}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                row[not has_ids :] for row in [("sample_id", "image", "label"), *rows]
            )

"""Edge-case rows for the standard tables. All rows, including the malformed lines, are synthetic test data."""

from datetime import datetime
from math import inf, nan

JAN, FEB, MAR = (datetime(2024, month, 10, 2, 30) for month in (1, 2, 3))

RATINGS = [
    (1, 10, 5.0, JAN),
    (1, 10, 5.0, JAN),
    (1, 10, 1.0, FEB),
    (1, 9, 4.0, MAR),
    (1, 100, 3.5, MAR),
    (2, 10, 4.0, None),
    (2, 9, 4.5, JAN),
    (2, 100, 3.0, FEB),
    (2, 100, 2.0, FEB),
    (3, 40, 5.0, FEB),
    (3, 9, 3.5, JAN),
    (4, 50, 10.0, JAN),
    (5, 10, -1.0, datetime(2024, 1, 31, 23, 59, 59)),
    (6, -7, 4.0, FEB),
    (6, 10, 4.0, FEB),
    (6, 2**62, 4.0, MAR),
    (7, 10, 4.0, JAN),
    (7, 9, 4.0, FEB),
    (7, 40, 4.0, MAR),
    (None, 10, 5.0, JAN),
    (8, None, 5.0, JAN),
    (8, 10, None, JAN),
    (8, 10, nan, JAN),
    (8, 9, inf, JAN),
    (None, None, None, None),
]

RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "1,10,2.0,1",
    "1,40,4.5,1710037800",
    "1,40,4.5,1710037800",
    " 2 , 100 , 3.0 , 1707532200 ",
    "2,10,0.5,",
    "3,777,007.50,soon",
    "9,777,5,12345678901",
    "9,10,4,-5",
    "999999999999999999,9,4,0",
    " movieId ,title",
    "UserId,movieId,rating,timestamp",
    "",
    "   ",
    "\t",
    "1,10,4.0",
    "1,10,4,0,17",
    "1;10;4.0;17",
    "1000000000000000000,10,4.0,17",
    "\t1,10,4.0,17",
    "١,10,4.0,17",
    '"1",10,4.0,17',
    "1,-10,4.0,17",
    "1,10 ,4.0,17",
    "1,10,.5,17",
    "1,10,4.,17",
    "1,10,4e0,17",
    "1,10,NaN,17",
    "1,10,4.0," + "9" * 20_000,
]

MOVIES = [
    (9, "Same Title", "Drama| Drama |drama"),
    (10, "Same Title", "|Drama||Folk Tale|"),
    (40, None, "Drama"),
    (50, ' Padded, "quoted" 霧 ', None),
    (60, "Nobody Rated This", "Drama"),
    (-7, "Negative Id", ""),
]

UPLOADS = {
    "movies": [
        "movieId,title,genres",
        '9,"A, The (1995)",Drama',
        '61,"Say ""Hi"", ok","x|y"',
        '61,"Ends in a backslash \\",',
        '10,"",""',
        '"62", spaced ,""""',
        '63,"' + 'long, ""title"" ' * 5_000 + '",Epic',
        '64,"never closed,Drama',
        '65,stray " quote,Drama',
        '66,"closed" early,Drama',
        "67,one,two,three",
        "68,too few",
        " 69,padded id,Drama",
        "",
    ],
    "points": [
        "1.5\t-2e-1\t3",
        " +.5 \t 5. \t1E3\t 007 ",
        "4\t0",
        "4\t0",
        "7",
        "1\t\t2",
        "1\tnan\t2",
        "1\t1e999\t2",
        "1\t2d\t2",
        "1\t2\t-1",
        "1\t2\t1234567890",
        "\t".join(["0.25"] * 3_000 + ["1"]),
        "",
    ],
    "measures": [
        "a,1,2,3,4,5,6,7,8",
        " b , 1.5 ,-2e3,+.5,NaN,Infinity,7kg,0x10,1e999",
        ',1d,,"3"',
        "c,1,2,3,4,5,6,7,8,9,10",
        "  ",
        "",
    ],
    "categories": [
        ",".join(["a", *"x" * 22, "1"]),
        ",".join(["b", " x", "X", "?", "", *"é" * 18, " 012 ", "surplus"]),
        ",".join(["", *"x" * 22, "yes"]),
        "c,short",
        " ",
    ],
}


def _make_point(*leading_coords: float) -> list[float]:
    return [*leading_coords, *[0.0] * (10 - len(leading_coords))]


POINTS = [
    (1, _make_point(0, 0), 0),
    (2, _make_point(0, 0), 1),
    (3, _make_point(10, 0), 1),
    (4, _make_point(5, 1), None),
    (5, _make_point(0, 2), 0),
    (6, _make_point(10, 2), 5),
    (7, _make_point(2**30, -(2**30)), None),
    (8, _make_point(0, 1), 1),
    *((100 + i, _make_point(i % 4, 64 if i == 0 else 3), 3) for i in range(40)),
    (-1, None, 0),
    (-2, [], 0),
    (-3, [1.0] * 9, 0),
    (-4, [1.0] * 11, 0),
    (-5, _make_point(nan), 0),
    (-6, _make_point(0, None), 0),
    (-7, _make_point(-inf), 0),
]


def _measure(i: int) -> tuple:
    return (
        str(i),
        float(i % 7),
        500.0 if i == 3 else i % 3,
        2.5,
        i * i / 8,
        -i % 5,
        i // 9,
        i % 2,
        3.0 * i,
    )


MEASURES = [
    *map(_measure, range(40)),
    ("copy", *_measure(5)[1:]),
    ("null", None, *[1.0] * 7),
    ("nan", *[1.0] * 7, nan),
    ("infinite", 1.0, -inf, *[1.0] * 6),
]

CLASSIFIER_TRAIN_ROWS = [
    ("1", "b", "", *"k" * 20, "0"),
    ("2", "a", "?", *"k" * 20, "1"),
    ("3", "B", "it's \\ ${odd}", *"k" * 20, "1"),
    ("4", "￮", " ", *"k" * 20, "0"),
    ("5", "🎞", "", *"k" * 20, "1"),
    ("6", "b", "é", *"k" * 20, "1"),
    ("7", None, "x", *"k" * 20, "1"),
    ("8", "z", "x", *"k" * 20, " 1"),
    ("9", "z", "x", *"k" * 20, None),
]

CLASSIFIER_PREDICT_ROWS = [
    ("1", "🎞", "it's \\ ${odd}", *"k" * 20, None),
    (' quoted, "id" ', "z", None, *"K" * 20, None),
    ("", "b", "", *"k" * 20, "1"),
]

CLASSIFIER_LOG = [
    *(
        (i, "tied", score, label)
        for i, (score, label) in enumerate([(0.9, 1), (0.8, 1), (0.8, 0), (0.5, 1)])
    ),
    (4, "tied", 0.5, 0),
    (4, "tied", 0.5, 0),
    (5, "tied", -0.0, 0),
    (6, "tied", 0.0, 1),
    (7, "tied", nan, 1),
    (8, "tied", 0.7, 2),
    (9, "tied", None, 0),
    (1, "Tied", 7.0, 0),
    (2, "Tied", -3.0, 1),
    (1, "only positives", 0.2, 1),
    (1, "only negatives", 0.9, 0),
    (1, "unusable", inf, 1),
]

REGRESSOR_LOG = [
    (1, "linear", 11.0, 10.0),
    (1, "linear", 11.0, 10.0),
    (2, "linear", 19.0, 20.0),
    (3, "linear", 5.0, 4.0),
    (1, "boosted", 8.0, 99.0),
    (2, "boosted", 22.0, 20.0),
    (3, "boosted", nan, 4.0),
    (4, "boosted", 1.0, 1.0),
    (1, "Linear", 3.0, 2.0),
    (2, "Linear", 1.0, 2.0),
    (1, "unusable", 1.0, None),
]

_UPLOAD_LINES = [
    (kind, f"{kind}.txt", line) for kind, lines in UPLOADS.items() for line in lines
]

TABLES = {
    "ratings": RATINGS,
    "rating_lines": [
        (i, f"part-{i % 2}.csv", line) for i, line in enumerate(RATING_LINES)
    ],
    "movies": MOVIES,
    "upload_lines": [(i, *line) for i, line in enumerate(_UPLOAD_LINES)],
    "points": POINTS,
    "cluster_rows": [row[:-1] for row in MEASURES],
    "class_train": CLASSIFIER_TRAIN_ROWS,
    "class_predict": CLASSIFIER_PREDICT_ROWS,
    "regress_train": MEASURES,
    "regress_predict": MEASURES[30:],
    "classifier_log": CLASSIFIER_LOG,
    "regressor_log": REGRESSOR_LOG,
}

"""Small tables of edge-case rows. All log lines, names and texts are synthetic."""

from datetime import date
from math import inf, nan

from tests.support import make_line_rows


def make_log_line(
    ip="192.0.2.7",
    user='"ana"',
    time="02/Mar/2024:08:15:00 +0000",
    request="GET /a HTTP/1.1",
    status=200,
    size=40,
    referer="-",
    tail="",
):
    return (
        f'{ip} - {user} [{time}] "{request}" {status} {size} "{referer}" "curl/8"{tail}'
    )


LOG_LINES = [
    make_log_line(),
    make_log_line(),
    make_log_line(user='"-"'),
    make_log_line(user="-", status=404),
    make_log_line(user='"Ana"', tail=' "edge" 0.3 ""'),
    make_log_line(referer=""),
    make_log_line(ip="host.example"),
    make_log_line(ip="192.0.2.07"),
    *(
        make_log_line(size=size)
        for size in ("-", "--", "0-511", "0042", -1, 2**40, 2**53 + 1, 2**63)
    ),
    make_log_line(request='GET /say"hi" $1 \\ é HTTP/1.1', status=500),
    make_log_line(request='x" 200 1 "y" "z'),
    make_log_line(time="29/Feb/2024:23:59:59 -0330"),
    make_log_line(time="10/Mar/2024:02:30:00 +0000"),
    make_log_line(time="01/Mar/2024:00:10:00 +0530"),
    *(
        make_log_line(ip="192.0.2.9", time=time)
        for time in (
            "29/Feb/2023:10:00:00 +0000",
            "02/Mar/2024:24:00:00 +0000",
            "02/Mar/2024:10:00:60 +0000",
            "02/Xxx/2024:10:00:00 +0000",
            "02/Mar/2024:10:00:00 +9900",
            "02/Mar/2024:10:00:00 +0060",
            "2/Mar/2024:10:00:00 +0000",
            "0 +0100",
        )
    ),
    " " + make_log_line(),
    make_log_line()[:60],
    "",
]

TEXTS = [
    "",
    " ",
    "a",
    "a ",
    " a",
    "a  b",
    "A\tb",
    "a b a　b",
    "é é 🌱 ａ",
    "x " * 3000,
    "z" * 5000,
]

PASSENGERS = [
    (1, 1, 1, "Roe, Capt. Al", "male", 10.0, 0, 0, "T1", 7.25, None, "C"),
    (1, 1, 1, "Roe, Capt. Al", "male", 10.0, 0, 0, "T1", 7.25, None, "C"),
    (1, 0, 2, "Roe, Mr. Al", "female", None, 1, 2, "", 0.0, "", ""),
    (
        None,
        0,
        10,
        "Al Roe",
        "female",
        nan,
        2**31 - 1,
        2**31 - 1,
        " pad ",
        -3.5,
        '"',
        None,
    ),
    (
        3,
        9,
        2,
        "Roe, Dr. Al, Rev. B",
        "Male",
        inf,
        None,
        0,
        "a,b",
        inf,
        "back\\slash\\",
        "s",
    ),
    (4, -1, 10, 'Roe, Mlle. "Jo"', "", -1.0, 0, None, '""', nan, "#1", " "),
    (
        5,
        None,
        None,
        "Roe, Mrs. Jo\n",
        None,
        0.1,
        0,
        0,
        "two\nlines",
        None,
        "cr\rlf\r\n",
        "Q",
    ),
    (6, 1, 3, "Roe, . Jo", None, 33.3, 0, 0, "é🌱", 7.25, "\t", "Q"),
    (7, 0, 3, "Roe,  Miss. Jo, Jr", "male", 1e9, 0, 1, "null", 3e38, '\\"', "S"),
    (2**40, 1, 3, "Roe, Don. Jo", "female", 5.0, 3, 0, "\r", 1e-40, "\n", "S"),
    (None,) * 12,
]

CSV_LINES = [
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    '1,0,3,"Roe, Mr. Al ""Red""",male,22,1,0,A/5,7.25,,S',
    '1,0,3,"Roe, Mr. Al ""Red""",male,22,1,0,A/5,7.25,,S',
    '"+2","1","01","back\\",female,"3.8e1",-0,0,"",.5,"", ',
    "9223372036854775808,2147483648,3rd, x ,Male,NaN,1.5, 1,\\N,$12.50,#,s",
    "#4,1,1,a,b,1e39,0,0,t,1f,c,Q,extra,cells",
    "5,1",
    ",,,,,,,,,,,",
    '""',
    "",
    "   ",
    "\t",
]

SPARSE_LINES = [
    "1 1:2 3:1",
    "1 1:2 3:1",
    " +1  1:0.5   2:1e1 ",
    "1.0 02:3",
    "0 2:4 3:0",
    "-0 1:.5 4:5.",
    "0",
    "0 2:-1.5",
    "2 3:7",
    "7 " + " ".join(f"{index}:40" for index in range(1, 301)),
    "",
    "  ",
    " # 1 1:1",
    "1:1 2:2",
    "NaN 1:1",
    "1e999 1:1",
    "1 1:1e999",
    "1 1:NaN",
    "1 1:1,5",
    "1 1:",
    "1 :1",
    "1 1:2:3",
    "1 -1:2",
    "1\t1:1",
    "1 1:1 # note",
    "1 0:1",
    "1 2:1 1:1",
    "1 1:1 1:1",
    "1 1:1 2147483648:1",
    "1 0:1 x",
]


def _make_dense_lines(width):
    ones = ["1"] * (width - 1)
    first_tokens = [
        "1",
        "1",
        "-2.5e0",
        "+.5",
        "7.",
        "1000",
        "0." + "3" * 40,
        "NaN",
        "1e999",
        "?",
        "1d",
        "1 ",
        "1 1",
    ]
    return [
        *(" ".join([token, *ones]) for token in first_tokens),
        "  " + " ".join(str(dim % 3) for dim in range(width)) + " ",
        "\t".join(["1", *ones]),
        " ".join(ones),
        "",
        " ",
    ]


EDGE_CASE_TABLES = {
    "access_log": [
        *make_line_rows(LOG_LINES, "a.example", date(2024, 3, 2)),
        *make_line_rows(LOG_LINES[:4], "a.example", date(2024, 3, 4), start=-10),
        *make_line_rows(LOG_LINES[-3:], "b.example", date(2024, 3, 4), start=2**40),
    ],
    "text_lines": make_line_rows(TEXTS * 2, "words.txt"),
    "documents": make_line_rows([*TEXTS, None, "a\r\nb\n\nc", "a"]),
    "short_texts": [
        *make_line_rows([*TEXTS, None, "good good day"], 1.0),
        *make_line_rows(["bad day", "BAD\r\nnews\x0b\f", "\t\n", "a"], 0.0, start=100),
        *make_line_rows(
            [*TEXTS, None, "Good NEWS", "unheard of", "bad " * 2000], None, start=-50
        ),
        *make_line_rows(["stray label"], 0.5, start=200),
        *make_line_rows(["stray label"], nan, start=300),
    ],
    "passengers_train": PASSENGERS,
    "passengers_test": [row[:1] + row[2:] for row in PASSENGERS[2:]],
    "passenger_csv": [
        (100 * dataset_index + line_no, line, dataset, f"{dataset}.csv", line_no)
        for dataset_index, dataset in enumerate(["train", "test"])
        for line_no, line in enumerate(CSV_LINES, start=1)
    ],
    "svm_counts": make_line_rows(SPARSE_LINES, start=-3),
    "svm_forest": [
        *make_line_rows(SPARSE_LINES[:9] + SPARSE_LINES[10:], "train"),
        *make_line_rows(
            [*SPARSE_LINES, "1 9:1", "0 1:-3 2147483647:1"], "test", start=100
        ),
    ],
    "token_matrix": make_line_rows(_make_dense_lines(16)),
    "mixture_points": make_line_rows(_make_dense_lines(3)),
    "keyed_pairs": [
        *[(1, "hot", 2**31 - 1)] * 6,
        *(
            (None, key, -5)
            for key in (None, None, "", " ", "10", "2", "Z", "z", "é", "ａ", "🌱")
        ),
        (2**40, "only null", None),
    ],
    "observations": [
        (-5, 1.0, 4.0, 19.0),
        (0, 2.0, 5.0, 26.5),
        (3, 5.0, 1.0, 19.0),
        (4, 4.0, 2.0, 20.0),
        (13, 4.0, 2.0, 20.0),
        (2**40 + 1, -3.0, 0.5, -7.0),
        (6, None, 1.0, 1.0),
        (7, 9.0, nan, 30.0),
        (8, inf, -8.0, 1.0),
        (9, -20.0, -inf, None),
    ],
    "embeddings": [
        (1, [0.5] * 64, 3),
        (2, [0.5] * 64, 3),
        (3, [0.5] * 64, 2),
        (4, [float(dim) for dim in range(64)], -1),
        (5, [20.0] * 64, None),
        (6, [1.0] * 63, 7),
        (7, [1.0] * 63 + [None], 7),
        (8, [1.0] * 63 + [nan], 7),
        (9, [-inf] + [1.0] * 63, 7),
        (10, None, 7),
        (11, [], 7),
    ],
}

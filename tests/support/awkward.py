"""Small edge-case input tables with ties, nulls, duplicates and unusual strings.

All data is synthetic, and much of it is deliberately corrupted. Values are drawn from small pools
so that collisions that are rare in real archives occur frequently.
"""

import datetime
import json
import random

from tests.support.games import (
    make_archive_url,
    make_archive_file,
    to_game_object,
    make_pgn,
    raw_game,
    make_player_side,
)

OWNERS = ["quorvexbot"] * 4 + [
    "quorvexbot2",
    "007",
    "ann",
    "Ann",
    "zoë",
    ' a,"b" ',
    "𝒜",
    "ｚ",
]
OPPONENTS = ["kim", "KIM", "lee", " lee", "", None]
RESULTS = ["win"] * 5 + ["resigned", "timeout", "checkmated", "agreed"]
RESULTS += ["WIN", "abandoned", "", None]
RATINGS = [1500] * 4 + [1499, 1510, 1725, 900, 4001, 0, -5, None]
TIME_CLASSES = ["blitz"] * 6 + ["bullet", "daily", "Blitz", "10", "a/b=c ", "", None]
TIME_CONTROLS = [
    "180",
    "180+2",
    "60",
    "0",
    "1/86400",
    "180+",
    "1234567",
    "180\n",
    "-",
    None,
]
END_TIMES = [
    1_710_036_000,
    1_710_039_600,
    1_710_115_199,
    1_700_000_000,
    0,
    -1,
    17 * 10**11,
    None,
]
# In the test time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
TIMESTAMPS = [
    datetime.datetime(2024, 3, 10, 2, 30),
    datetime.datetime(2024, 11, 3, 1, 30),
    datetime.datetime(2024, 6, 30, 23, 30),
    datetime.datetime(2024, 2, 29, 23, 0),
    datetime.datetime(2022, 12, 31, 23, 0),
    datetime.datetime(2025, 1, 1),
    datetime.datetime(1500, 1, 1),
]
OPENING_LINES = [
    "e4 c5 Nf3 d6 d4 cxd4 Nxd4 Nf6",
    "e4 c5 Nf3 e6 d4 cxd4 Nxd4",
    "e4 c5 Nc3 d6 d4 cxd4",
    "e4 c6 d4 d5",
    "d4 d5 c4",
    "c4 e5",
]
OPENING_NAMES = [
    "Alder Gambit",
    "alder gambit",
    "Alder Gambit ",
    'Birch, "Old" Line',
    "Çedar\\",
    None,
]
ECO_CODES = ["B10", "B10", "B20", "A00", None]

PGN_CORRUPTIONS = [
    lambda text: None,
    lambda text: "",
    lambda text: " \n\t",
    lambda text: text[: len(text) * 3 // 4],
    lambda text: text.replace("\n", "\r\n"),
    lambda text: text.replace(". ", ". "),
    lambda text: text.replace("2. ", "٢. "),
    lambda text: text.replace("2. ", "{naïve\n♞ 🙂} 2. "),
    lambda text: text.replace("3. ", "(3. a3 $1) {a [b} c] d} 3... "),
    lambda text: text.replace("Nf3", "Nf3!?"),
    lambda text: text.replace(" 1-0", " 0-1 1/2-1/2  "),
    lambda text: text.replace('[Date "2024', '[Date "0000'),
    lambda text: text.replace("[StartTime ", "[StartTime  "),
    lambda text: '[Date "????.??.??"]\n[ECO "b10"]\n[ECO \n"B10"]\n' + text,
    lambda text: '[Date "2024.02.30"]\n[Note ""]\r\n [Indented "x"]\n[A "b"] \n' + text,
    lambda text: '[EndTime "24:00:00"]\n[Note  "a \\, [b]\rc"]\n[Cut "of\n' + text,
    lambda text: text + ' "\\" \r [',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_games = _games(rng, 700)
    files, responses, listing = _generate_archives(rng)
    return {
        "raw_games": raw_games,
        "refetched_games": _generate_refetched_games(rng, raw_games),
        "archive_files": files,
        "archive_responses": responses,
        "archive_listing": listing,
        "tracked_players": [
            {
                "username": name,
                "all_archives": rng.choice(["True", "False", "true", None]),
            }
            for name in OWNERS[:-2]
        ],
        "opening_lines": _generate_book(rng),
        "opening_csv": _generate_book_file(),
        "events": _generate_events(rng),
    }


def _add_move_numbers(moves: list[str]) -> str:
    return " ".join(
        f"{i // 2 + 1}. {move}" if i % 2 == 0 else move for i, move in enumerate(moves)
    )


def _generate_pgn(rng: random.Random) -> str | None:
    moves = rng.choice([*OPENING_LINES, "h4 h5"]).split()
    if rng.random() < 0.3:
        moves[rng.randrange(len(moves))] = "a3"
    moves = (moves + rng.choice([[], ["h3"], ["Ke2", "Ke7"] * 9]))[
        : rng.choice([3, 99, 99])
    ]
    if rng.random() < 0.5:
        clocks = [
            "0:02:58",
            "0:01:30",
            "0:00:18",
            "0:00:17.9",
            "100:00:00",
            "0:3:00",
            "0:02:59.12",
        ]
        moves = [f"{move} {{[%clk {rng.choice(clocks)}]}}" for move in moves]
    start = rng.choice(TIMESTAMPS) + datetime.timedelta(
        minutes=rng.choice([0, 1, 31, 62, 300])
    )
    text = make_pgn(
        _add_move_numbers(moves), start, rng.choice([60, 60, 59, 120, 4000, 0, -60])
    )
    text = f'[ECO "{rng.choice(ECO_CODES)}"]\n{text}'
    return rng.choice(PGN_CORRUPTIONS)(text) if rng.random() < 0.3 else text


def _games(rng: random.Random, num_games: int) -> list[dict]:
    def generate_player_side(name: str | None) -> dict | None:
        is_missing = rng.random() < 0.04
        return (
            None
            if is_missing
            else make_player_side(name, rng.choice(RATINGS), rng.choice(RESULTS))
        )

    games = []
    for row_id in rng.sample(range(-50, 5000), num_games):
        owner = rng.choice(OWNERS)
        names = [
            rng.choice([owner, owner, owner.upper()]),
            rng.choice(OWNERS + OPPONENTS),
        ]
        white, black = map(generate_player_side, rng.sample(names, 2))
        if white and black and rng.random() < 0.1:
            white["result"], black["result"] = "stalemate", "50move"
        year, month = rng.choice(
            [(2023, 12), (2024, 1), (2024, 3), (2024, 4), (2024, 13)]
        )
        delay = datetime.timedelta(
            rng.choice([0, 7, 14, 21, 60]), 0, rng.choice([0, 0, 1])
        )
        games.append(
            raw_game(
                row_id,
                owner,
                archive_year=year,
                archive_month=month,
                fetched_at=datetime.datetime(2024, 2, 20) + delay,
                uuid=rng.choice([None, "", "hot"] + [f"id-{rng.randrange(500)}"] * 20),
                pgn=_generate_pgn(rng),
                time_control=rng.choice(TIME_CONTROLS),
                end_time=rng.choice(END_TIMES),
                rated=rng.choice([True, True, True, False, None]),
                time_class=rng.choice(TIME_CLASSES),
                rules=rng.choice(["chess"] * 8 + ["Chess", "", None]),
                white=white,
                black=black,
            )
        )
    return games


def _generate_refetched_games(rng: random.Random, raw_games: list[dict]) -> list[dict]:
    def is_refetched(game: dict) -> bool:
        return game["username"] in OWNERS[:7] and game["archive_month"] in (1, 4)

    fields = ["white", "black", "pgn", "rules", "time_class", "url", "url"]
    updated_games = [
        game | {field: rng.choice(raw_games)[field] for field in rng.sample(fields, 2)}
        for game in raw_games
        if is_refetched(game) and rng.random() < 0.7
    ]
    games = [
        *updated_games,
        *filter(is_refetched, _games(rng, 60)),
        raw_game(0, "newcomer"),
    ]
    fetch_times = [datetime.datetime(2024, 1, 1), *[datetime.datetime(2024, 5, 1)] * 3]
    games = [
        game | {"row_id": row_id, "fetched_at": rng.choice(fetch_times)}
        for row_id, game in enumerate(games)
    ]
    return games + rng.sample(games, 15)


def _generate_game_objects(rng: random.Random) -> list[dict]:
    schema_drift_overrides = [
        {},
        {},
        {"uuid": 17, "rated": "yes"},
        {"white": "nobody", "time_class": ["blitz"]},
        {
            "black": {
                "username": 7,
                "rating": "unrated",
                "result": "win",
                "flags": {"a": {"b": 1}},
            }
        },
        {
            "white": {"rating": 2**40},
            "white.rating": 1,
            "extra": [{"inside": 1}],
            "Extra": 0.5,
        },
    ]
    objects = [
        to_game_object(game) | rng.choice(schema_drift_overrides)
        for game in _games(rng, 5)
    ]
    return [
        {k: v for k, v in game.items() if rng.random() < 0.95} for game in objects
    ] + [{}]


def _generate_archives(rng: random.Random) -> tuple[list[dict], ...]:
    file_bodies = ["", "[]", "null", "[1]", "[{}, null]"]
    file_bodies += ["[{}] x", "[{}][]", '[{"uuid": "a"', "[{'a': 1}]"]
    response_bodies = ["{}", '{"games": []}']
    response_bodies += ['{"games": null}', '{"games": [1]}', '{"games": [{', "[]", None]
    months = [
        "2023/12",
        "2024/01",
        "2024/02",
        "2024/5/",
        "2024/06",
        "2024/07//",
        "02024/008",
    ]
    invalid_months = [
        "2024/13",
        "0/1",
        "2024/06?page=2",
        "archives",
        "99999999999/1",
        "2024/06\n",
    ]
    paths = ["2024/06/games.json", "2024/games.json", "2024/5/games.json"]
    paths += ["2024/07/games.json.tmp"]
    files = [make_archive_file("games.json", _generate_game_objects(rng))]
    responses = []
    listing = []
    for owner in dict.fromkeys(OWNERS):
        for path in rng.sample(paths, 3):
            files.append(
                make_archive_file(f"{owner}/{path}", _generate_game_objects(rng))
            )
        files.append(
            make_archive_file(f"{owner}/2024/02/games.json", file_bodies.pop())
        )
        for month in [*months, *rng.sample(months + invalid_months, 6)]:
            url = make_archive_url(owner, month)
            listing.append({"username": owner, "url": url, "listed_at": TIMESTAMPS[0]})
            for _ in range(rng.randrange(3)):
                games_json = json.dumps({"games": _generate_game_objects(rng)})
                responses.append(
                    {
                        "response_id": len(responses),
                        "username": owner,
                        "url": url,
                        "fetched_at": rng.choice(TIMESTAMPS[:2]),
                        "status": rng.choice([200] * 5 + [429, None]),
                        "body": rng.choice([games_json, rng.choice(response_bodies)]),
                    }
                )
        listing.append({"username": owner, "url": None, "listed_at": TIMESTAMPS[0]})
    return (
        [file | {"modified_at": rng.choice(TIMESTAMPS)} for file in files],
        responses,
        listing,
    )


def _generate_book(rng: random.Random) -> list[dict]:
    prefixes = [line.split()[: rng.randint(1, 8)] for line in OPENING_LINES * 3]
    pgns = [
        _add_move_numbers(moves)
        for moves in [*map(str.split, OPENING_LINES), *prefixes]
    ]
    pgns += [None, "", "1. ", " 1.e4 c6\t", "1. e4 1... c5"]
    return [
        {
            "ord": ordinal,
            "eco": rng.choice(ECO_CODES),
            "family": rng.choice(OPENING_NAMES),
            "name": rng.choice(OPENING_NAMES),
            "pgn": pgn,
        }
        for ordinal, pgn in zip(rng.sample(range(-9, 99), len(pgns)), pgns)
    ]


def _generate_book_file() -> list[dict]:
    lines = [
        "eco,family,name,pgn",
        "B10,Alder Gambit,Alder Gambit,1. e4",
        'B20, Alder ,"Birch, ""Old"" Line",1. e4 c5 ',
        '"",,"Çedar\\",1. d4',
        "",
        " ",
        ",,,",
        "A00,Too few",
        "A00,Too,many,1. c4,",
        'A00,Unclosed,"quote,1. c4',
        '#A00,5" wide,"""",1. h4 h5',
        "B10,Alder Gambit,Alder Gambit,1. e4",
    ]
    rows = [
        {"line_no": 3 * index + 5, "line_text": line}
        for index, line in enumerate(lines)
    ]
    return rows[::-1]


def _generate_events(rng: random.Random) -> list[dict]:
    event_sequences = [
        ["view", "click", "purchase", "view"],
        ["signup", "view", "click", "purchase", "error"],
        ["signup", "view", "click", "error"],
        ["error", "error"],
        ["view click", "purchase"],
        [None, "view", "View"],
    ]
    events = [
        {
            "event_id": rng.choice([step, step, step, 0]),
            "ts": rng.choice(
                [start_time + datetime.timedelta(minutes=step // 2)] * 15 + [None]
            ),
            "user_id": user_id,
            "event_type": event_type,
        }
        for user_id in [*range(8), None]
        for start_time in TIMESTAMPS
        for step, event_type in enumerate(rng.choice(event_sequences))
    ]
    return events + rng.sample(events, 20)

import pytest
from pyspark.sql.functions import get, lit, split

from gamelake.functions.boards import START_POSITION, positions
from tests.support.compare import evaluate_column_function

GAMES = {
    "pawn first": "d4 Nf6 c4 e6",
    "transposed": "c4 e6 d4 Nf6",
    "there and back": "Nf3 Nf6 Ng1 Ng8",
    "castling": "e4 d5 Nf3 Nc6 Bc4 Bg4 O-O Qd7 d3 O-O-O+",
    "in passing": "e4 a6 e5 d5 exd6",
    "promotion": "h4 g5 hxg5 a6 g6 a5 gxh7 a4 hxg8=N!",
    "named file": "d4 a6 Nf3 a5 Nfd2",
    "pinned knight": "d4 e6 Nc3 Bb4 e3 a6 Ne2",
    "side line": "e4 ( d4) e5",
    "no moves": "",
}


@pytest.fixture(scope="module")
def played(spark):
    games = [moves.split() for moves in GAMES.values()]
    return dict(
        zip(
            [*GAMES, None],
            evaluate_column_function(spark, positions, [*games, None], "array<string>"),
        )
    )


def get_pieces(position: str, squares: str) -> str:
    return "".join(
        position[8 * int(s[1]) - 8 + "abcdefgh".index(s[0])] for s in squares.split()
    )


def test_transpositions_reach_same_position(played):
    assert played["pawn first"][-1] == played["transposed"][-1]
    assert played["pawn first"][1] != played["transposed"][1]
    assert played["there and back"][-1] == START_POSITION + "w"


@pytest.mark.parametrize(
    ("game", "squares", "expected"),
    [
        ("castling", "e1 f1 g1 h1 a8 c8 d8 e8", ".RK..kr."),
        ("in passing", "d5 d6 e5", ".P."),
        ("promotion", "g8 h7", "N."),
        ("named file", "b1 d2 f3", "NN."),
        ("pinned knight", "c3 e2 g1", "NN."),
    ],
)
def test_special_moves(played, game, squares, expected):
    assert get_pieces(played[game][-1], squares) == expected


def test_replay_stops_at_first_non_move_token(played):
    assert [len(played[game]) for game in ("side line", "no moves", None)] == [1, 0, 0]


def test_positions_handles_full_batch(spark):
    repeated_moves = split(lit(" ".join([GAMES["there and back"]] * 10)), " ")
    games_df = spark.range(10_000, numPartitions=1).withColumn(
        "positions", positions(repeated_moves)
    )
    assert (
        games_df.filter(get("positions", 39) == START_POSITION + "w").count() == 10_000
    )

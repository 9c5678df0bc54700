"""Compute the board position after each move, replaying a batch in one NumPy step per ply.

Archives contain illegal moves, so legality is not enforced. If no piece can legally make a move,
the most plausible candidate is used.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Piece codes index PIECE_SYMBOLS: positive for White, negative for Black. Square 0 is a1, 7 is h1.
PIECE_SYMBOLS = ".PNBRQKkqrbnp"
PAWN, KNIGHT, BISHOP, ROOK, QUEEN, KING = range(1, 7)
START_POSITION = "RNBQKBNR" + "P" * 8 + "." * 32 + "p" * 8 + "rnbqkbnr"
SAN_MOVE_PATTERN = re.compile(r"([NBRQK]?)([a-h]?)([1-8]?)x?([a-h])([1-8])=?([NBRQ]?)")
# White's castling squares: (king target, rook source, rook target).
CASTLING = {"O-O": (6, 7, 5), "O-O-O": (2, 0, 3)}
UNSPECIFIED = -1


def positions(moves: Column) -> Column:
    """Return the position after each move: 64 characters (a1 to h8), then ``w`` or ``b`` to move.

    Replay stops at the first token that is not valid algebraic notation.
    """
    return arrow_udf(_replay_games, "array<string>")(moves)


def _replay_games(games: pa.Array) -> pa.Array:
    tokens = games.flatten().dictionary_encode()
    parsed_tokens = np.array(
        [_parse_move(token) for token in tokens.dictionary.to_pylist()], np.int8
    )
    moves = parsed_tokens.reshape(-1, 7)[tokens.indices.to_numpy()]
    lengths = games.value_lengths().fill_null(0).to_numpy().copy()
    game_offsets = np.cumsum(lengths) - lengths

    initial_board = np.array(
        [(PIECE_SYMBOLS.index(symbol) + 6) % 13 - 6 for symbol in START_POSITION],
        np.int8,
    )
    symbol_bytes = np.frombuffer(PIECE_SYMBOLS.encode(), np.uint8)
    position_bytes = np.zeros((len(moves), 65), np.uint8)
    active_games = np.arange(len(games))
    boards = np.tile(initial_board, (len(games), 1))
    ply = 0
    while len(active_games):
        has_next_move = lengths[active_games] > ply
        has_next_move[has_next_move] = (
            moves[game_offsets[active_games[has_next_move]] + ply, 0] > 0
        )
        lengths[active_games[~has_next_move]] = ply
        active_games = active_games[has_next_move]
        boards = boards[has_next_move]
        move_idx = game_offsets[active_games] + ply
        _apply_moves(boards, moves[move_idx], -1 if ply % 2 else 1)
        position_bytes[move_idx, :64], position_bytes[move_idx, 64] = symbol_bytes[
            boards
        ], ord("bw"[ply % 2])
        ply += 1

    position_bytes = position_bytes[position_bytes[:, 64] > 0]
    string_offsets = np.arange(0, position_bytes.size + 1, 65, np.int32)
    position_strings = pa.StringArray.from_buffers(
        len(position_bytes), pa.py_buffer(string_offsets), pa.py_buffer(position_bytes)
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), position_strings
    )


def _parse_move(token: str) -> tuple[int, ...]:
    """Parse SAN into piece, source file and rank, target, resulting piece and castling rook squares."""
    token = token.rstrip("+#!?")
    if castling := CASTLING.get(token.replace("0", "O")):
        return KING, UNSPECIFIED, UNSPECIFIED, castling[0], KING, *castling[1:]
    if not (san_match := SAN_MOVE_PATTERN.fullmatch(token)):
        return (0,) * 7
    symbol, from_file, from_rank, to_file, to_rank, promotion = san_match.groups()
    from_file = from_file if symbol else from_file or to_file
    return (
        PIECE_SYMBOLS.index(symbol or "P"),
        ord(from_file) - ord("a") if from_file else UNSPECIFIED,
        int(from_rank) - 1 if from_rank else UNSPECIFIED,
        8 * (int(to_rank) - 1) + ord(to_file) - ord("a"),
        PIECE_SYMBOLS.index(promotion or symbol or "P"),
        UNSPECIFIED,
        UNSPECIFIED,
    )


def _apply_moves(boards: np.ndarray, moves: np.ndarray, side: int) -> None:
    """Apply one move to each board in place."""
    piece, from_file, from_rank, target, resulting_piece, rook_source, rook_target = (
        moves.T
    )
    is_castling = rook_source != UNSPECIFIED
    back_rank_offset = 0 if side > 0 else 56
    target = target + back_rank_offset * is_castling

    board_idx, source = np.nonzero(boards == side * piece[:, None])
    is_candidate = (from_file[board_idx] == UNSPECIFIED) | (
        from_file[board_idx] == source % 8
    )
    is_candidate &= (from_rank[board_idx] == UNSPECIFIED) | (
        from_rank[board_idx] == source // 8
    )
    board_idx = board_idx[is_candidate]
    source = source[is_candidate]
    legality = np.zeros(len(board_idx), np.int8)
    is_ambiguous = np.bincount(board_idx)[board_idx] > 1
    legality[is_ambiguous] = _classify_move_legality(
        boards[board_idx[is_ambiguous]],
        source[is_ambiguous],
        target[board_idx[is_ambiguous]],
        side,
    )
    sort_order = np.lexsort((-legality, board_idx))
    best_idx = sort_order[np.unique(board_idx[sort_order], return_index=True)[1]]
    boards[board_idx[best_idx], source[best_idx]] = 0

    all_board_idx = np.arange(len(boards))
    behind_target = (target - 8 * side) % 64
    is_en_passant = (
        (piece == PAWN)
        & (from_file != target % 8)
        & (boards[all_board_idx, target] == 0)
    )
    is_en_passant &= boards[all_board_idx, behind_target] == -side * PAWN
    boards[is_en_passant, behind_target[is_en_passant]] = 0
    boards[is_castling, back_rank_offset + rook_source[is_castling]] = 0
    boards[is_castling, back_rank_offset + rook_target[is_castling]] = side * ROOK
    boards[all_board_idx, target] = side * resulting_piece


def _classify_move_legality(
    boards: np.ndarray, source: np.ndarray, target: np.ndarray, side: int
) -> np.ndarray:
    """Score each move: 0 if the target is unreachable, 1 if it exposes the king, otherwise 2."""
    occupied = np.packbits(boards != 0, axis=1, bitorder="little").view("<u8").ravel()
    piece = boards[np.arange(len(boards)), source]
    is_reachable = REACHES[piece, source, target] & (
        BETWEEN[source, target] & occupied == 0
    )

    occupied = occupied & ~SQUARE_MASKS[source] | SQUARE_MASKS[target]
    king_square = np.argmax(boards == side * KING, axis=1)
    board_idx, enemy_square = np.nonzero(
        (boards * side <= -BISHOP) & is_reachable[:, None]
    )
    attacks_king = REACHES[
        boards[board_idx, enemy_square], enemy_square, king_square[board_idx]
    ] & (enemy_square != target[board_idx])
    attacks_king &= (
        BETWEEN[enemy_square, king_square[board_idx]] & occupied[board_idx] == 0
    )
    return is_reachable * (
        2 - (np.bincount(board_idx[attacks_king], minlength=len(boards)) > 0)
    )


def _build_move_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of empty-board piece moves and bitboards of in-between squares."""
    rank, file = np.divmod(np.arange(64), 8)
    rank_delta = rank - rank[:, None]
    file_delta = file - file[:, None]
    distance = np.maximum(abs(rank_delta), abs(file_delta))
    is_straight = (rank_delta == 0) | (file_delta == 0)
    is_diagonal = abs(rank_delta) == abs(file_delta)
    pawn_moves = ((rank_delta == 1) & (abs(file_delta) <= 1)) | (
        (rank_delta == 2) & (file_delta == 0)
    )
    piece_moves = [
        abs(rank_delta * file_delta) == 2,
        is_diagonal,
        is_straight,
        is_diagonal | is_straight,
        distance == 1,
    ]

    between_masks = np.zeros((64, 64), np.uint64)
    for step in range(1, 7):
        square = np.arange(64)[:, None] + step * (
            8 * np.sign(rank_delta) + np.sign(file_delta)
        )
        between_masks |= SQUARE_MASKS[square % 64] * (
            (is_straight | is_diagonal) & (step < distance)
        )
    return (
        np.array(
            [distance < 0, pawn_moves, *piece_moves, *piece_moves[::-1], pawn_moves.T]
        ),
        between_masks,
    )


SQUARE_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
REACHES, BETWEEN = _build_move_tables()

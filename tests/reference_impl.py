"""Plain-Python statements of the keyword rules, used as brute-force checks."""

import re

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def utrim(s):
    return None if s is None else s.strip(_WS)


def pieces(cell, delimiter=","):
    if cell is None:
        return []
    return [p.strip(_WS) for p in cell.split(delimiter) if p.strip(_WS)]


def repair(ps, keep_trailing=True):
    out, held = [], None
    for p in ps:
        if re.fullmatch(r"[0-9]+", p):
            held = p
            continue
        out.append(f"{held},{p}" if held is not None else p)
        held = None
    if held is not None and keep_trailing:
        out.append(held)
    return out


def cell_keywords(cell, drop_markers=True):
    if drop_markers and cell is not None and utrim(cell) in ("!ERROR", "NA"):
        return []
    return repair(pieces(cell))


def explode_carry(cells):
    """(article_index, position, keyword) with held numbers carried to later articles."""
    rows, held = [], None
    for idx, (title, cell) in enumerate(cells):
        pos = 0
        for p in pieces(cell):
            if re.fullmatch(r"[0-9]+", p):
                held = p
                continue
            rows.append((idx, pos, title, f"{held},{p}" if held is not None else p))
            held = None
            pos += 1
    if held is not None:
        rows.append((len(cells), 0, "", held))
    return rows

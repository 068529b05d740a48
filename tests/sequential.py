"""Plain-Python models that apply changes one at a time, used as the
reference for the bulk Spark versions."""

from __future__ import annotations


def _long(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def circulation(books, loans, members, employees, calls):
    """books: {isbn: status}; loans: [(issued_id, isbn, title)]; members and
    employees: sets of ids; calls: dicts sorted by seq.  Returns
    ({seq: (action, outcome, isbn)}, final statuses, appended loans, appended returns)."""
    status = dict(books)
    loan_isbns: dict[str, set] = {}
    for lid, isbn, _ in loans:
        s = loan_isbns.setdefault(lid, set())
        if isbn is not None:
            s.add(isbn)
    out, new_loans, new_returns = {}, [], []
    for c in calls:
        seq, lid = c["seq"], c["issued_id"]
        if c["action"] == "issue":
            isbn = c["isbn"]
            if status.get(isbn) != "yes":
                out[seq] = ("issue", "unavailable", isbn)
                continue
            member, emp = c["member_id"], c["emp_id"]
            valid = (
                lid is not None
                and not _long(lid, 10)
                and lid not in loan_isbns
                and (member is None or (member in members and not _long(member, 30)))
                and (emp is None or (emp in employees and not _long(emp, 10)))
            )
            if not valid:
                out[seq] = ("issue", "invalid", isbn)
                continue
            loan_isbns[lid] = {isbn}
            status[isbn] = "no"
            new_loans.append((seq, lid, isbn))
            out[seq] = ("issue", "issued", isbn)
        else:
            if _long(c["return_id"], 10) or _long(lid, 10) or _long(c["book_quality"], 10):
                out[seq] = ("return", "invalid", None)
                continue
            new_returns.append((seq, c["return_id"], lid))
            if lid is not None and lid in loan_isbns:
                for isbn in loan_isbns[lid]:
                    if isbn in status:
                        status[isbn] = "yes"
                first = min(loan_isbns[lid]) if loan_isbns[lid] else None
                out[seq] = ("return", "returned", first)
            else:
                out[seq] = ("return", "unknown_loan", None)
    return out, status, new_loans, new_returns


def merge_feed(rows, key, columns, changes, referenced, lengths):
    """rows: {key: {col: value}}; changes: dicts (distinct change_id).
    Returns (final rows, {change_id: reason}, events) where events lists
    (key, change_id, op, changed_at, values-after) for applied changes."""
    table = {k: dict(v) for k, v in rows.items()}
    rejected, events = {}, []
    for ch in sorted(changes, key=lambda c: c["change_id"]):
        k, op, cid = ch[key], ch["op"], ch["change_id"]
        if any(_long(ch[c], n) for c, n in lengths.items()):
            rejected[cid] = "too_long"
            continue
        present = k in table
        if op == "insert":
            if present:
                rejected[cid] = "key_exists"
                continue
            table[k] = {c: ch[c] for c in columns}
        elif op == "update":
            if not present:
                rejected[cid] = "no_such_key"
                continue
            for c in ch["set_columns"] or []:
                table[k][c] = ch[c]
        elif op == "delete":
            if not present:
                rejected[cid] = "no_such_key"
                continue
            if k in referenced:
                rejected[cid] = "referenced"
                continue
            del table[k]
        events.append((k, cid, op, ch["changed_at"], dict(table[k]) if k in table else None, ch))
    return table, rejected, events


def scd2(rows, events):
    """Versions (key, values, valid_from, valid_to) from start rows and applied events."""
    open_v = {k: [dict(v), None] for k, v in rows.items()}
    closed = []
    for k, _cid, op, at, after, _ch in events:
        cur = open_v.get(k)
        if op == "delete":
            closed.append((k, cur[0], cur[1], at))
            del open_v[k]
        elif op == "insert" or after != cur[0]:
            if cur is not None:
                closed.append((k, cur[0], cur[1], at))
            open_v[k] = [dict(after), at]
    return closed + [(k, v[0], v[1], None) for k, v in open_v.items()]


def price_intervals(rows, events):
    open_v = {k: [v["rental_price"], None] for k, v in rows.items()}
    out = []
    for k, _cid, op, at, after, ch in events:
        cur = open_v.get(k)
        if op == "delete":
            out.append((k, cur[0], cur[1], at))
            del open_v[k]
        elif op == "insert" or (
            "rental_price" in (ch["set_columns"] or []) and after["rental_price"] != cur[0]
        ):
            if cur is not None:
                out.append((k, cur[0], cur[1], at))
            open_v[k] = [after["rental_price"], at]
    return out + [(k, v[0], v[1], None) for k, v in open_v.items()]

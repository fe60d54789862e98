"""Sequential, one-request-at-a-time versions of the jobs, used as brute-force checks.

They follow the collection's rules literally with Python sets and dicts, on
small inputs collected from the test tables.
"""

from __future__ import annotations


def dedupe_by_seq(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def add_tag(state: dict, bid, tag: str) -> None:
    """Insert one pair; a real insert of ``done`` removes ``todo``."""
    if tag == "":
        return
    tags = state.setdefault(bid, set())
    if tag in tags:
        return
    tags.add(tag)
    if tag == "done":
        tags.discard("todo")


def replay_tag_requests(bookmark_ids, pairs, reqs):
    state: dict = {}
    for tag, bid in pairs:
        state.setdefault(bid, set()).add(tag)
    for r in dedupe_by_seq(reqs):
        bid, tag = r["bookmark_id"], r["tag"]
        if bid not in bookmark_ids:
            continue
        if tag.startswith("-"):
            state.get(bid, set()).discard(tag[1:])
        else:
            add_tag(state, bid, tag)
    return {(t, b) for b, ts in state.items() for t in ts}


def entry_tags(text: str) -> set:
    """Tags of one entry inserted in code-point order of their spelling, lower-cased."""
    state: dict = {0: set()}
    for tok in sorted({t for t in text.split(" ") if t}):
        add_tag(state, 0, tok.lower())
    return state[0]


def replay_edits(bookmarks, pairs, edits):
    """Edits one at a time; a url is taken while another bookmark has it."""
    rows = {b["id"]: dict(b) for b in bookmarks}
    current = {b["url"]: b["id"] for b in bookmarks}
    tags: dict = {}
    for tag, bid in pairs:
        tags.setdefault(bid, set()).add(tag)
    rejects = {}
    accepted_ids = set()
    for e in dedupe_by_seq(edits):
        i = e["id"]
        if i not in rows:
            rejects[e["seq"]] = "unknown id"
            continue
        if any(e[f] is None for f in ("name", "url", "description", "tags")):
            rejects[e["seq"]] = "missing field"
            continue
        if e["url"] == "":
            rejects[e["seq"]] = "empty url"
            continue
        url = e["url"]
        if current.get(url, i) != i:
            rejects[e["seq"]] = "url taken"
            continue
        old_url = rows[i]["url"]
        if current.get(old_url) == i:
            del current[old_url]
        current[url] = i
        rows[i].update(name=e["name"], url=url, description=e["description"])
        tags[i] = entry_tags(e["tags"])
        accepted_ids.add(i)
    edited = {i: (rows[i]["url"], rows[i]["name"], rows[i]["creation_time"],
                  rows[i]["description"], tuple(sorted(tags.get(i, set()))))
              for i in accepted_ids}
    return edited, rejects


def replay_admin(pairs, favorites, admin):
    tags: dict = {}
    for tag, bid in pairs:
        tags.setdefault(bid, set()).add(tag)
    favs = set(favorites)
    report = {}
    for r in sorted(admin, key=lambda r: r["seq"]):
        act = r["action"]
        if act == "rename":
            new = r["new_name"]
            if new is None or new == "":
                report[r["seq"]] = ("rejected", 0)
                continue
            old = r["tag_name"]
            n = 0
            if old != new:
                for ts in tags.values():
                    if old in ts and new not in ts:
                        ts.discard(old)
                        ts.add(new)
                        n += 1
            report[r["seq"]] = ("applied", n)
        elif act == "delete":
            n = 0
            for ts in tags.values():
                if r["tag_name"] in ts:
                    ts.discard(r["tag_name"])
                    n += 1
            report[r["seq"]] = ("applied", n)
        elif act == "favorite":
            path = "/tags/" + r["tag_name"]
            report[r["seq"]] = ("applied", 0 if path in favs else 1)
            favs.add(path)
        else:
            report[r["seq"]] = ("rejected", 0)
    final = {(t, b) for b, ts in tags.items() for t in ts}
    return final, favs, report


def dump_pairs(content: str):
    """Line pairs of one dump file, following the line rules literally."""
    parts = content.split("\n")
    ends = content.endswith("\n")
    if ends:
        parts = parts[:-1]
    lines = []
    for i, line in enumerate(parts):
        followed = ends or i < len(parts) - 1
        lines.append(line[:-1] if followed and line.endswith("\r") else line)
    return [(k, lines[2 * k], lines[2 * k + 1]) for k in range(len(lines) // 2)]


def replay_ingest(bookmarks, pairs, dumps):
    """Entries one at a time; returns (rows, tags, report, first_tags)."""
    rows = {b["id"]: dict(b) for b in bookmarks}
    by_url = {b["url"]: b["id"] for b in bookmarks}
    state: dict = {}
    for tag, bid in pairs:
        state.setdefault(bid, set()).add(tag)
    hwm = max([b["id"] for b in bookmarks] + [bid for _, bid in pairs] + [0])
    report = []
    first_tags = {}
    for d in sorted(dumps, key=lambda d: (d["submitted_at"], d["file"])):
        batch = d["batch_tags"].split(" ")
        for pos, name_line, url_line in dump_pairs(d["content"]):
            url, _, rest = url_line.partition(" ")
            tokens = (rest.split(" ") if " " in url_line else []) + batch
            toks = sorted({t for t in tokens if t})
            if url == "":
                continue
            if url in by_url:
                bid, new = by_url[url], False
            else:
                hwm += 1
                bid, new = hwm, True
                name = (name_line or url).replace("<", "&lt").replace(">", "&gt")
                rows[bid] = dict(id=bid, url=url, name=name,
                                 creation_time=int(d["submitted_at"].timestamp()),
                                 description="")
                by_url[url] = bid
                first_tags[bid] = entry_tags(" ".join(toks))
            for t in toks:
                add_tag(state, bid, t.lower())
            report.append((d["file"], pos, new, bid))
    return rows, state, report, first_tags


def fts_lower(s: str) -> str:
    """Per-character lower case, as the full-text rules define it."""
    s = s.replace("İ", "i").replace("Σ", "σ")
    return "".join(ch.lower() if len(ch.lower()) == 1 else ch for ch in s)


def starts(low: str, p: str):
    return [i for i in range(len(low) - len(p) + 1) if low.startswith(p, i)] if p else []


def highlight(text: str, phrases) -> str:
    low = fts_lower(text)
    spans = sorted((i, i + len(p)) for p in {fts_lower(p) for p in phrases if len(p) >= 3}
                   for i in starts(low, p))
    runs = []
    for s, e in spans:
        if runs and s < runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], e)
        else:
            runs.append([s, e])
    out, pos = [], 0
    for s, e in runs:
        out.append(text[pos:s] + "<mark>" + text[s:e] + "</mark>")
        pos = e
    return "".join(out) + text[pos:]


def phrase_hit(row, phrase, fields=("name", "url", "description")) -> bool:
    return len(phrase) >= 3 and any(fts_lower(phrase) in fts_lower(row[f]) for f in fields)


def near_hit(row, a, b, n) -> bool:
    if len(a) < 3 or len(b) < 3:
        return False
    la, lb = fts_lower(a), fts_lower(b)
    for f in ("name", "url", "description"):
        low = fts_lower(row[f])
        for x in starts(low, la):
            for y in starts(low, lb):
                if (x <= y and y - (x + len(la)) <= n - 2) or \
                   (y < x and x - (y + len(lb)) <= n - 2):
                    return True
    return False


def like_hit(row, text) -> bool:
    import re
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pat = "%" + text.translate(fold) + "%"
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pat)
    return any(re.fullmatch(rx, row[f].translate(fold), re.S) for f in ("url", "name", "description"))


def text_search(rows, text):
    """{id: (matched_by, name, description)} for the main search over ``rows``."""
    terms = [t for t in text.split(" ") if len(t) >= 3]
    hits = {}
    if terms:
        for r in rows:
            if all(phrase_hit(r, t) for t in terms):
                hits[r["id"]] = ("fts", highlight(r["name"], terms), highlight(r["description"], terms))
    if hits:
        return hits
    return {r["id"]: ("like", r["name"], r["description"]) for r in rows if like_hit(r, text)}


def local_day(epoch: int, tz: str):
    import datetime as dt
    from zoneinfo import ZoneInfo
    return dt.datetime.fromtimestamp(epoch, ZoneInfo(tz)).date()


def valid_day(d):
    import datetime as dt
    import re
    if d is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        return None
    try:
        return dt.date.fromisoformat(d)
    except ValueError:
        return None


def answer_search_log(bookmarks, pairs, reqs):
    """{query_id: [(id, matched_by, name, description)]} in result order."""
    tags: dict = {}
    for t, b in pairs:
        tags.setdefault(b, set()).add(t)
    order = sorted(bookmarks, key=lambda r: (-r["creation_time"], -r["id"]))
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = {}
    for r in reqs:
        q, d = r["q"], r["d"]
        res = []
        if d is not None:
            day = valid_day(d)
            tz = r["tz"] or "UTC"
            if day is not None:
                for b in order:
                    ts = tags.get(b["id"], set())
                    if ts and not any("private" in t.translate(fold) for t in ts) and \
                            local_day(b["creation_time"], tz) == day:
                        res.append((b["id"], "date", b["name"], b["description"]))
        elif q is not None and q.startswith("# "):
            want = q[2:].split(" ")
            if "" not in want:
                for b in order:
                    if set(want) <= tags.get(b["id"], set()):
                        res.append((b["id"], "tags", b["name"], b["description"]))
        elif q is not None:
            hits = text_search(order, q)
            res = [(b["id"],) + hits[b["id"]] for b in order if b["id"] in hits]
        out[r["query_id"]] = res
    return out


def replay_all_logs(bookmarks, pairs, favorites, dumps, edits, deletes, tag_requests, admin, seen=lambda *state: None):
    """All logs in one order, one event at a time; returns ``(rows by url, tag sets by id, favorites, rejects)``.

    ``seen`` is called with the time, the rows and the tag sets after each event.
    """
    rows = {b["id"]: dict(b) for b in bookmarks}
    by_url = {b["url"]: b["id"] for b in bookmarks}
    state: dict = {}
    for tag, bid in pairs:
        state.setdefault(bid, set()).add(tag)
    favorites, rejects = set(favorites), set()
    newest = max([0, *rows, *state, *(r["id"] for r in edits),
                  *(r["bookmark_id"] for log in (deletes, tag_requests) for r in log)])
    events = [(d["submitted_at"], 0, d["file"], d) for d in dumps]
    for kind, log in enumerate((edits, deletes, tag_requests, admin), 1):
        events += [(r["sent_at"], kind, r["seq"], r) for r in dedupe_by_seq(log)]
    for at, kind, key, r in sorted(events, key=lambda e: e[:3]):
        if kind == 0:
            for pos, name, url_line in dump_pairs(r["content"]):
                url, _, rest = url_line.partition(" ")
                if url == "":
                    rejects.add((kind, key, pos))
                    continue
                if url not in by_url:
                    newest += 1
                    by_url[url] = newest
                    rows[newest] = dict(id=newest, url=url, creation_time=int(at.timestamp()), description="",
                                        name=(name or url).replace("<", "&lt").replace(">", "&gt"))
                for t in sorted({t for t in rest.split(" ") + r["batch_tags"].split(" ") if t}):
                    add_tag(state, by_url[url], t.lower())
        elif kind == 1:
            row = rows.get(r["id"])
            if row is None or any(r[f] is None for f in ("name", "url", "description", "tags")) or r["url"] == "" \
                    or by_url.get(r["url"], r["id"]) != r["id"]:
                rejects.add((kind, key, None))
                continue
            del by_url[row["url"]]
            by_url[r["url"]] = r["id"]
            row.update(name=r["name"], url=r["url"], description=r["description"])
            state[r["id"]] = entry_tags(r["tags"])
        elif kind == 2:
            if r["bookmark_id"] not in rows:
                rejects.add((kind, key, None))
                continue
            del by_url[rows.pop(r["bookmark_id"])["url"]]
            state.pop(r["bookmark_id"], None)
        elif kind == 3:
            if r["bookmark_id"] not in rows:
                rejects.add((kind, key, None))
            elif r["tag"].startswith("-"):
                state.get(r["bookmark_id"], set()).discard(r["tag"][1:])
            else:
                add_tag(state, r["bookmark_id"], r["tag"])
        elif r["action"] == "favorite":
            favorites.add("/tags/" + r["tag_name"])
        elif r["action"] == "rename" and not r["new_name"]:
            rejects.add((kind, key, None))
        else:
            for ts in state.values():
                if r["tag_name"] in ts and (r["action"] == "delete" or r["new_name"] not in ts):
                    ts.discard(r["tag_name"])
                    if r["action"] == "rename":
                        ts.add(r["new_name"])
        seen(at, rows, state)
    return {row["url"]: row for row in rows.values()}, state, favorites, rejects

"""Writes a lines table as a folder of newline-terminated text files, one per file name."""

import os


def write_feed(lines, folder):
    rows = sorted(lines.select("file_name", "line_no", "value").collect())
    handles = {}
    for r in rows:
        if r.file_name not in handles:
            path = os.path.join(folder, r.file_name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            handles[r.file_name] = open(path, "wb")
        handles[r.file_name].write((r.value + "\n").encode("utf-8"))
    for h in handles.values():
        h.close()
    return folder

"""A plain-Python model of the quoting rules, used as a brute-force check of the Spark parser.

It walks each file character by character. It is deliberately simple and
slow; it only ever sees the small test tables.
"""

from __future__ import annotations


def parse_file(text: str, delimiter: str = ",", quote: str = '"', multi_line: bool = True):
    """Yield (first_line_no, raw_record, fields) for every non-empty record of a file's text.

    The text is the file's lines joined and terminated by line feeds. A
    carriage return before a line feed belongs to the line break. fields
    holds values with quoting undone, empty fields as None.
    """
    i, n, line_no = 0, len(text), 1
    while i < n:
        start, start_line = i, line_no
        fields, value, quoted_any, in_quote, at_field_start = [], [], False, False, True
        while i < n:
            ch = text[i]
            if in_quote:
                if ch == quote:
                    if i + 1 < n and text[i + 1] == quote:
                        value.append(quote)
                        i += 2
                        continue
                    in_quote = False
                    i += 1
                    # After a closing quote, Spark's CSV reader drops white space and
                    # control characters up to the delimiter; any other text makes the
                    # field the quoted value in quotes followed by that text as written.
                    j = i
                    while j < n and ord(text[j]) <= 32 and text[j] not in (delimiter, "\n"):
                        j += 1
                    nxt = text[j] if j < n else "\n"
                    if nxt in (delimiter, "\n"):
                        i = j
                    else:
                        value = [quote, *value, quote]
                    continue
                if ch == "\n":
                    if not multi_line:
                        break
                    line_no += 1
                value.append(ch)
                i += 1
                continue
            if ch == "\n":
                break
            if ch == delimiter:
                fields.append(value)
                value, at_field_start, quoted_any = [], True, False
                i += 1
                continue
            if ch == quote and at_field_start:
                in_quote, quoted_any, at_field_start = True, True, False
                i += 1
                continue
            at_field_start = False
            value.append(ch)
            i += 1
        end = i
        if in_quote and end == n and text.endswith("\n"):
            # A quote still open at the end of the file: the file's last line
            # feed ends the last line, it is not part of the field.
            end = n - 1
            if value and value[-1] == "\n":
                value.pop()
            line_no -= 1
        raw = text[start:end]
        if raw.endswith("\r"):
            raw = raw[:-1]
            if not in_quote and value and value[-1] == "\r":
                value.pop()
        fields.append(value)
        i = end + 1
        line_no += 1
        if raw == "":
            continue
        values = ["".join(v) if v else None for v in fields]
        yield start_line, raw, values


def model_records(pdf, text_col: str, multi_line: bool, header: bool):
    """(file_name, line_no, raw, values) of every data record of a lines table, brute force."""
    out = []
    for fname, g in pdf.sort_values(["file_name", "line_no"]).groupby("file_name"):
        if multi_line:
            text = "".join(t + "\n" for t in g[text_col])
            recs = list(parse_file(text))
            line_nos = g["line_no"].tolist()
            recs = [(line_nos[ln - 1], raw, vals) for ln, raw, vals in recs]
        else:
            recs = []
            for ln, t in zip(g["line_no"], g[text_col]):
                for _, raw, vals in parse_file(t + "\n", multi_line=False):
                    recs.append((ln, raw, vals))
        if header and recs:
            recs = recs[1:]
        out += [(fname, ln, raw, vals) for ln, raw, vals in recs]
    return out

"""Small test tables of edge-case rows. All names, contact details, digests and corrupt files are synthetic."""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

DATASETS = ("patients", "stock_lots", "prescriptions", "till_receipts", "encounters")
WAREHOUSE_TABLES = ("events", "orders", "lineitem", "customer", "part")
TABLES = (
    *DATASETS,
    *WAREHOUSE_TABLES,
    "landing_files",
    "source_registry",
    "file_rules",
    "table_rules",
    "rule_edits",
    "drug_dictionary",
    "site_pages",
)

NULL_LIKE_VALUES = [
    None,
    "",
    " ",
    "\t",
    "\xa0",
    "NA",
    "NaN",
    "None",
    "N/A",
    "null",
    " NA",
    "none",
    "NA\n",
]
TEXTS = [
    "plain",
    "Plain",
    "plain ",
    "é",
    "😀",
    "ｚ",
    "it's",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\rlf\r\nend",
    "back\\slash",
    "${env:HOME}",
    "YES",
    "0",
    "70 kg",
    "70kg",
    "M",
    "Mö",
    "m_",
    "5 EUR",
    "usd5",
    "¥",
    "ann@post.example",
    "éann@post.exampleé",
    "x@y",
    "555-010-1234",
    "٥٥٥٠١٠١٢٣٤",
    "é5550101234",
    "4000 0000 0000 0002",
    "000-12-3456",
    "ab12" * 8,
    "ab12" * 8 + "\n",
    "Zm9v" * 8 + "==",
    "long words " * 300 + "555.010.9999",
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    " 2024-2-9 ",
    "01-06-2025",
    "15-01-2026",
    "6/6/2025",
    "13/1/2025",
    "2/30/2024",
    "31-04-2025",
    "5 dEc 2024",
    "Oct 9, 2024",
    "Sept 9, 2024",
    "1582-10-10",
    "0999-01-01",
    "9999-12-31 23:59:59",
    "2024-01-01 24:00:00",
    "2024-01-01\n",
    "\t2024-01-01",
    "1-2-25",
    "Q3 2025",
]
AMOUNTS = [
    "$1,234.50",
    "1234.50",
    "12",
    "0",
    "-0.0",
    "-3",
    "2.5",
    "$ 20.00",
    " 5.00€ ",
    "1e3",
    "1e-400",
    "5.",
    ".5",
    "1d",
    "¥5",
    "$",
    "12\n",
]
DRUGS = [
    "Zorbatex",
    "Zorbatex Forte",
    "ZORBATEX",
    "Quilmarin",
    "Quilmarine",
    "Crème Velora",
    "Velo",
    "Tab 20/5",
    "Ab",
    "Night Drops Mirakel",
    "--",
]
MISSPELLED_DRUGS = [
    "Zorbatx",
    "zorbatex.",
    "Forte, Zorbatex",
    "Zorbatex 5mg",
    "Quilmarn",
    "Qiulmarin",
    "Creme Velora",
    "Vel",
    "Velos",
    "Velox",
    "Velax",
    "Vlax",
    "b",
    "xyz",
    "xy",
    "中文",
    "𐐀𐐁",
    "Drops Night Mirakle",
    "Mirakel",
    "quilmarin " * 30,
    "...",
]
FLAGS = [
    "Yes",
    "Yes",
    "yes",
    " Yes ",
    "Y",
    "true",
    "1",
    "\xa0y",
    "No",
    "No",
    "No",
    "No",
    "No",
    "maybe",
    "",
    None,
]
INTEGERS = [None, 0, -1, 1, 5, 5, 5, 7, 8, 9, 10, 12, 121, 2**33, 2**53, 2**53 + 1]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    0.125,
    1.015,
    2.5,
    5.0,
    5.0,
    5.0,
    7.0,
    -3.25,
    1e-7,
    2e7,
]
SOURCES = [
    "North Rx",
    "North Rx",
    " North Rx\xa0",
    "north rx",
    "Süd",
    "old/Süd",
    "Stray",
]

EDGE_CASE_CSV_FILES = {
    "empty": b"",
    "blank lines": b"\n\r\n\n",
    "only a mark": b"\xef\xbb\xbf",
    "header alone": b"\xef\xbb\xbfAge,Name",
    "two marks": b"\xef\xbb\xbf\xef\xbb\xbfAge\n1\n",
    "mark and latin": b"\xef\xbb\xbfName\ncaf\xe9\n",
    "unclosed": b'Name,Age\n"open,1\nnext,2\n',
    "unclosed at the end": b'Name\n"ends""',
    "too long": b"Name,Age\na,1,\n",
    "stray quotes": b'Name,Age\n5" nail,1\n"a"b"c,2\n "x",3\n',
    "lone return": b"Name\na\rb\r\nc\r",
    "one column": b'Age\n1\n""\n\n3\nNA\n',
    "nameless": b'""\n \n',
    "blank names": b",, \n1,2,3\n",
    "steps": b"Price,Quantity,Age\n0.1,9223372036854775806,1e0\n1.1,9223372036854775807,2.\n2.1,,+3\n",
    "wide numbers": b"Item ID,Quantity,Price\n9007199254740992,9223372036854775808,1e999\n9007199254740993,1,1\n",
    "turns": b"a,b,c,d,e,f,g,h\n"
    + b"".join(
        b",".join(b"x" if row in (0, i + 1) else b"r%d" % row for i in range(8)) + b"\n"
        for row in range(11)
    ),
}
CELL_VALUES_BY_COLUMN = {
    "Item ID": ["1", "2", "3", "+3", "003", " 4 ", "5", "6", "9000000000"],
    "Product Name": DRUGS + MISSPELLED_DRUGS + ["NA"],
    "Quantity": ["5", "5", "6", "7", "-2", "8", "1000", "0"],
    "Price": ["2.5", "2.50", "3.", ".5", "4e0", "-0.0", "0", "", "320000"],
    "Price ($)": ["0", "0.0", "-1.5", "0"],
    " Price": ["1", "free"],
    "Age": ["30", "31", "45", "130", "null"],
    "Expiry Date": DATES,
    "Sold  On": ["31-12-2025", "01-06-2025", "02-06-2025 08:00:00"],
    "Active": ["true", "FALSE", " True "],
    "Name": TEXTS + NULL_LIKE_VALUES[1:],
    "Unused": ["", "NA"],
}


def build_workbook(rows, inline=False):
    """Build an XLSX file whose first tab is its second sheet. A tuple cell is a formula's (type, cached result)."""
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, tuple):
            return f'<c r="{cell_ref}" t="{value[0]}"><f>X()</f><v>{value[1]}</v></c>'
        if isinstance(value, str) and inline:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        if isinstance(value, str):
            shared_strings.append(
                f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
            )
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(1)}</v></c>'
        if value is None:
            return f'<c r="{cell_ref}" s="1"/>'
        return f'<c r="{cell_ref}" t="{"b" if isinstance(value, bool) else "n"}"><v>{value + 0}</v></c>'

    sheet_xml = "".join(
        f'<row r="{row_num}">{"".join(render_cell(f"{chr(65 + i)}{row_num}", value) for i, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, start=1)
        if row
    )
    parts = {
        "workbook.xml": '<workbook xmlns:r="urn:links"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<all><Relationship Id="a" Target="one.xml"/>'
        '<Relationship Id="b" Target="two.xml"/></all>',
        "one.xml": '<worksheet><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>',
        "two.xml": f"<worksheet><sheetData>{sheet_xml}</sheetData></worksheet>",
        "styles.xml": '<styles><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styles>',
        **(
            {}
            if inline
            else {"sharedStrings.xml": f"<sst>{''.join(shared_strings)}</sst>"}
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def _random_timestamp(rng):
    return datetime(
        2024, rng.choice([1, 2, 4, 6, 7, 12]), rng.choice([1, 28]), rng.choice([0, 23])
    )


def _generate_dataset_rows(rng, schema, num_rows):
    def build_value_pool(field):
        if pa.types.is_timestamp(field.type):
            return [None, *(_random_timestamp(rng) for _ in range(9))]
        if pa.types.is_integer(field.type):
            return (
                [None, 1, 1, 1, 2, 3]
                if field.name in ("pharmacy_code", "product_id")
                else INTEGERS[
                    : 13 if field.type == pa.int32() else rng.choice([13, 14, 16])
                ]
            )
        if pa.types.is_floating(field.type):
            return DOUBLES
        if field.name in ("product_name", "drug_name"):
            return DRUGS + MISSPELLED_DRUGS + NULL_LIKE_VALUES
        if field.name.endswith(("_id", "_number")):
            return (
                NULL_LIKE_VALUES
                + ["000-000-0000"]
                + [f"555-010-{number:04d}" for number in range(2 * num_rows)]
            )
        return NULL_LIKE_VALUES + (
            DATES
            if "date" in field.name
            else AMOUNTS if "amount" in field.name else TEXTS
        )

    value_pools = {field.name: build_value_pool(field) for field in schema}
    rows = [
        {name: rng.choice(values) for name, values in value_pools.items()}
        | {schema.names[0]: 7 * i - 20}
        for i in range(num_rows)
    ]
    for i, row in enumerate(rows if "copay" in value_pools else ()):
        row.update(
            patient_id=None if i == 9 else i,
            patient_phone=i + (i > 120),
            copay=row["qty"] and 0.5 * row["qty"],
            age=44,
        )
        row.update(
            ordered_on="31-12-2025" if i % 2 else "01-06-2025",
            verification_on="01-06-2025" if i % 2 else "31-12-2025",
            manufacturer=None,
        )
    return rows


def _generate_file_rows(rng):
    def format_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\r\n') or rng.random() < 0.1
            else text
        )

    files = {
        f"North Rx/{name}.csv": content for name, content in EDGE_CASE_CSV_FILES.items()
    }
    for file_num in range(30):
        header = ["Item ID", "Product Name"][: rng.choice([0, 2])] + rng.choices(
            list(CELL_VALUES_BY_COLUMN), k=rng.randint(1, 6)
        )
        lines = [header] + [
            [rng.choice(CELL_VALUES_BY_COLUMN[name]) for name in header]
            for _ in range(rng.choice([1, 2, 3, 8, 16, 40]))
        ]
        text = rng.choice(["\n", "\r\n", "\n\n"]).join(
            ",".join(
                map(format_field, line[: rng.choice([1] + [9] * 40)] if i else line)
            )
            for i, line in enumerate(lines)
        )
        files[f"{rng.choice(SOURCES)}/Sheet {file_num % 22}.csv"] = text.encode(
            rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace"
        )
    long_file_lines = [
        f"{i},{i if i < 4_100 else 7},{i % 9},{2 * (i % 9) if i != 150 else 'NA'},{i + (i >= 2_000)}"
        for i in range(4_101)
    ]
    files["Süd/long.v2.csv"] = "\n".join(
        ["Item ID,Name,Quantity,Price,Age", *long_file_lines]
    ).encode()
    for path in (
        "root.csv",
        "Süd/upper.CSV",
        "Only Notes/notes.txt",
        "Süd/plain",
        "../escape.csv",
        "/Süd/_lead: 100%.csv",
        "Süd/.hidden.csv",
    ):
        files[path] = b"Age\n1\n1\n"
    timestamp = datetime(2024, 2, 29, 8, 30, 1)
    sheet = [
        ["When", None, 7, "Mixed"],
        [timestamp, True, 1, timestamp],
        [],
        [timestamp, False, 2.5, " a&b ", "beyond"],
        ["NA", ("e", "#N/A"), 1e21, ("str", "x")],
        [None],
    ]
    files |= {
        "Süd/shared.xlsx": build_workbook(sheet),
        "Süd/inline.xlsx": build_workbook(sheet, inline=True),
        "Süd/late text.xlsx": build_workbook(
            [["When"], *[[timestamp]] * 100, ["2024-01-01"]]
        ),
        "Süd/header alone.xlsx": build_workbook([["Age"]]),
        "Süd/headless.xlsx": build_workbook([]),
        "Süd/cut off.xlsx": build_workbook(sheet)[:200],
    }
    return [
        {
            "file_path": path,
            "modified_at": _random_timestamp(rng),
            "file_bytes": content,
        }
        for path, content in files.items()
    ]


def _generate_rule_rows(rng, schema, columns_by_file, lookup_columns=(None,)):
    def perturb_name(name):
        return rng.choice([name] * 12 + [name.upper(), f"\xa0{name} ", None])

    rules = [
        {name: rng.choice(FLAGS) for name in schema.names if name.startswith("is_")}
        | {
            "source_name": rng.choice([*SOURCES, None]),
            "file_name": perturb_name(file),
            "column_name": perturb_name(column),
        }
        | {
            "file_id": rng.choice([None, 1, 2]),
            "data_type": rng.choice(["int", "float", "date", "string", "Int", None]),
        }
        | {"lookup_column": rng.choice(lookup_columns)}
        for file, columns in columns_by_file.items()
        for column in [*columns, rng.choice(columns), "Absent"]
    ]
    return [
        rule | {"rule_id": 3 * i}
        for i, rule in enumerate(rng.sample(rules, len(rules)))
    ]


def _pages(rng):
    def render_nav(css_class, *hrefs):
        links = "".join(
            f"<A class='wide ddc-paging-item' HREF='{href}'>x</A>" for href in hrefs
        )
        invalid_links = '<a class="ddc-paging-items" href="/no.html">?</a><a class="ddc-paging-item">-</a>'
        return f'<nav class="{css_class}">{links}{invalid_links}</nav>'

    def render_drug_list(*page_nums):
        return (
            '<ul class="x ddc-list-column-2">'
            + "".join(
                f'<li><ul><li><a href="/med/{n}.html">x</a></ul>' for n in page_nums
            )
            + "</ul>"
        )

    subtitles = [
        '<p class="drug-subtitle"><b>Generic name:</b> <a><i>zorb</i>a&nbsp;tin </a><br>'
        "<B> Drug\nclass: </B><a>Calm &amp; Co</a></p>",
        '<div class="a drug-subtitle"><b>Generic name:</b><span><a>nested</a></span>'
        "<b>Drug class:</b><a>later</a></div><a>out</a>",
        '<p class="drug-subtitles"><b>Generic name:</b><a>no</a></p>'
        '<p class="drug-subtitle"><a>before</a><b>Drug class:</b></p><a>out</a>',
        '<p class="drug-subtitle"><b>Drug classes:</b><a>no</a><b>Generic name:</b><a></a>',
    ]
    ignored_markup = "<!-- <h1>Draft</h1> --><script>var t = '<h1>Wait</h1><a href=\"/med/60.html\">';</script>"
    site = {
        "/start.html": ignored_markup
        + render_nav("menu")
        + render_nav(
            "top ddc-paging",
            "az/a.html",
            "",
            "/az/../az/b.html",
            "/az/dead.html",
            "./az/a.html",
        )
        + render_nav("ddc-paging", "/x"),
        "/az/a.html": render_nav("ddc-mgb-2 ddc-paging", "/no.html")
        + render_nav("ddc-paging ddc-mgb-2", "az/c.html", "/az/b.html?p=1&amp;q=2")
        + render_drug_list(0, 1, 1, 99),
        "/az/b.html": "<p>no list</p></ul>",
        "/az/c.html": render_drug_list(*range(2, 12)).replace(
            "ddc-list", "ddc&#45;list"
        ),
    }
    for page_num in range(64):
        heading = (
            ""
            if page_num == 5
            else f"<h1> {(DRUGS + MISSPELLED_DRUGS)[page_num % 13]}<sup></sup></h1><h1>Second</h1>"
        )
        nav_links = (
            f'<a href="{page_num + 1}.html#top">next</a><a href="#top">top</a>'
            * (page_num < 58)
        )
        site[f"/med/{page_num}.html"] = (
            ignored_markup + nav_links + heading + subtitles[page_num % 4]
        )
    fetches = [
        (f"https://{host}.example{path}", 200, page)
        for host in ("one", "two")
        for path, page in site.items()
    ]
    fetches += [
        ("https://one.example/start.html", 503, render_nav("ddc-paging", "/down.html")),
        ("https://one.example/az/a.html", 200, None),
        (
            "https://two.example/med/0.html",
            200,
            '<h1>Changed</h1><a href="//one.example/med/../med/40.html">x</a>',
        ),
        ("https://three.example/start.html", None, None),
        ("https://four.example/start.html", 200, ""),
    ]
    return [
        dict(
            zip(("page_url", "http_status", "page_html"), fetch),
            fetch_id=i,
            fetched_at=_random_timestamp(rng),
        )
        for i, fetch in enumerate(fetches)
    ]


def generate_edge_case_rows(schemas, seed):
    rng = random.Random(seed)
    tables = {
        name: _generate_dataset_rows(
            rng, schemas[name], 240 if name == "encounters" else 80
        )
        for name in DATASETS + WAREHOUSE_TABLES
    }
    tables["landing_files"], tables["site_pages"] = _generate_file_rows(rng), _pages(
        rng
    )
    sources = ["North Rx", "Süd", "North Rx", " Stray", None, "Only Notes"]
    tables["source_registry"] = [
        {
            "entry_no": i,
            "source_id": i,
            "source_name": name,
            "source_type": None if i == 2 else "File",
        }
        for i, name in enumerate(sources)
    ]
    tables["drug_dictionary"] = [
        {
            "entry_no": i,
            "drug_name": name,
            "generic_name": rng.choice([None, "zorba tin", "other"]),
            "drug_class": rng.choice([None, "later"]),
        }
        for i, name in enumerate([None, "NA", "", *DRUGS, DRUGS[0]])
    ]
    headers = {
        f"Sheet {file_num}": rng.sample(
            [*CELL_VALUES_BY_COLUMN, "item_id", "Expiry Dates"], 9
        )
        for file_num in range(20)
    }
    headers |= dict.fromkeys(
        [*EDGE_CASE_CSV_FILES, "long.v2", "root", "escape", "_lead: 100%"],
        ["Age", "Name", "Item ID", "Quantity", "Price"],
    )
    tables["file_rules"] = _generate_rule_rows(
        rng,
        schemas["file_rules"],
        headers | {f"chain {i}": [f"link {i}", f"link {i + 1}"] for i in range(40)},
    )
    tables["file_rules"] = [
        rule
        for rule in tables["file_rules"]
        if rule["column_name"] != "Absent" or rule["rule_id"] % 4 == 0
    ]
    tables["file_rules"] += [
        {
            "rule_id": -ord(name),
            "file_name": "turns",
            "column_name": name,
            "is_unique": "Yes",
        }
        for name in "abcdefgh"
    ]
    lookup_columns = [
        None,
        "patients.customer_id",
        "stock_lots.item_id",
        "stock_lots.price",
        "encounters.created_at",
        "patients.row_no",
        "absent.id",
    ]
    tables["table_rules"] = _generate_rule_rows(
        rng,
        schemas["table_rules"],
        {name: schemas[name].names for name in DATASETS},
        lookup_columns,
    )
    unique_columns = {
        "customer_id",
        "phone_number",
        "item_id",
        "product_name",
        "total_sale",
        "encounter_number",
        "claim_number",
        "row_no",
    }
    for rule in tables["table_rules"]:
        rule["is_unique"] = (
            rng.choice(["Yes", "yes", "YES", "Y"])
            if rule["column_name"] in unique_columns
            else "No"
        )
    fields = [
        "is_unique",
        "is_mandatory",
        "is_sensitive",
        "data_type",
        "lookup_column",
        "file_id",
        None,
    ]
    edits = [
        rule
        | {
            "edit_id": i,
            "edited_at": _random_timestamp(rng),
            "field_name": rng.choice(fields),
            "new_value": rng.choice(FLAGS),
        }
        for i, rule in enumerate(rng.choices(tables["file_rules"][:120], k=400))
    ]
    tables["rule_edits"] = edits + edits[:20]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def read_schemas(data_dir):
    return {name: pq.read_schema(f"{data_dir}/{name}.parquet") for name in TABLES}


def write_tables(data_dir, schemas, rows_by_table):
    """Write one Parquet file per schema. Tables missing from `rows_by_table` are written empty."""
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)

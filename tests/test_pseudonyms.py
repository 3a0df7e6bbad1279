import hmac

import pyarrow.parquet as pq

from tests.compare import assert_matches_sql_definition, assert_rows_equal
from tests.event_log import logged_tasks
from unitbook.cli import main
from unitbook.reports.queries import daily_kpis
from unitbook.sources.schemas import REGISTRY_TABLES
from unitbook.upkeep.pseudonyms import SECRET_SETTING
from unitbook.upkeep.queries import pseudonymised_registry

# Dummy secret used only in tests.
SECRET = "a made-up secret"
PSEUDONYMISED_COLUMNS = "client_code investor_name institution_name mailing_address mobile email reg_no".split()


def expected_pseudonym(
    column: str, value: str | None, secret: str = SECRET
) -> str | None:
    message = f"{column}:{value}".encode()
    return value and hmac.new(secret.encode(), message, "sha256").hexdigest()[:32]


def masked(row: dict) -> dict:
    row = row | {
        column: expected_pseudonym(column, row[column])
        for column in PSEUDONYMISED_COLUMNS
        if column in row
    }
    if row.get("birth_date"):
        row["birth_date"] = row["birth_date"].replace(month=1, day=1)
    return row


def test_masks_only_pii_and_preserves_kpis(spark, messy_dir, tmp_path, configure):
    configure(SECRET_SETTING, SECRET)
    with logged_tasks(spark, tmp_path):
        details = pseudonymised_registry(spark, messy_dir, f"{tmp_path}/out")
    masked_dir = f"{tmp_path}/out/pseudonymised"
    tables = {}
    for table in REGISTRY_TABLES:
        tables[table.name] = list(
            map(masked, pq.read_table(table.path_in(messy_dir)).to_pylist())
        )
        expected = [tuple(row.values()) for row in tables[table.name]]
        assert_rows_equal(pq.read_table(table.path_in(masked_dir)), expected)
    joined_rows = []
    for investor in tables["investors"]:
        accounts = [
            row
            for row in tables["accounts"]
            if row["investor_id"] == investor["investor_id"]
        ]
        joined_rows += [investor | account for account in accounts] or [investor]
    assert_rows_equal(
        details, [tuple(map(row.get, details.columns)) for row in joined_rows]
    )
    assert_matches_sql_definition(daily_kpis(spark, masked_dir), daily_kpis, messy_dir)

    [log] = (path.read_text().lower() for path in tmp_path.glob("events-*"))
    hex_keys = (
        bytes(byte ^ pad for byte in SECRET.encode()).hex() for pad in (0, 0x36, 0x5C)
    )
    assert "sha2" in log and not any(
        text in log for text in (SECRET, "example.org", *hex_keys)
    )


def test_requires_secret_and_overwrites_output_on_rerun(
    spark, book, tmp_path, configure, capsys
):
    names = ["Zoë", "Zoë", "zoë", "Zoë ", "Zoë", "", None]
    for name in names:
        book.investor(investor_name=name)
    command = [
        "pseudonymise",
        "--data",
        book.write(tmp_path),
        "--output",
        f"{tmp_path}/copy",
    ]
    assert main(command) == 1 and SECRET_SETTING in capsys.readouterr().err
    assert not (tmp_path / "copy").exists()
    for secret in (SECRET, SECRET * 5):
        configure(SECRET_SETTING, secret)
        assert main(command) == 0
        actual = pq.read_table(
            f"{tmp_path}/copy/investors.parquet", columns=["investor_name"]
        )
        assert_rows_equal(
            actual,
            [(expected_pseudonym("investor_name", name, secret),) for name in names],
        )

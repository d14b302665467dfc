"""Reading provider files: exact texts, and broken records set aside.  All files are made up here."""

from __future__ import annotations

from foliolake.sources.provider_files import UNREADABLE, ingest_provider_files
from foliolake.sources.store import WarehouseStore

HEADER = "transaction_id,portfolio_name,ticker,transaction_type,quantity,price,transaction_date,provider,received_at\n"
TIME = "2024-01-02T03:04:05.123456Z"


def test_broken_records_are_set_aside(spark, tmp_path):
    files = {
        "csv": HEADER + f'1,"a ""b"", \nc","",BUY,0.1,NaN,2024-01-02,,{TIME}\n2,Book,X,BUY,many,1.0,2024-01-02,P,{TIME}\n'
                        f"3, Book ,X,BUY,1.0,1.0,2024-01-02,P,{TIME}\n",
        "json": f'{{"transaction_id":"4","ticker":" ","quantity":1e-17,"received_at":"{TIME}"}}\n{{"transaction_id":"5",\n'
                f'{{"transaction_id":"6","quantity":"NaN","received_at":"{TIME}"}}\n',
        "xml": f"<trades><trade><transaction_id>7</transaction_id><ticker></ticker><quantity>2.5</quantity></trade>"
               f"<trade><transaction_id>8</transaction_id><quantity>few</quantity></trade>"
               f"<trade><transaction_id>9</transaction_id><ticker> &lt;é&gt; </ticker></trade></trades>",
    }
    for name, text in files.items():
        (tmp_path / name / "provider").mkdir(parents=True)
        (tmp_path / name / "provider" / f"trades.{name}").write_text(text, encoding="utf-8")
    store = WarehouseStore(spark, str(tmp_path / "warehouse"))
    found = {r.transaction_id: r for r in ingest_provider_files(store, {name: str(tmp_path / name) for name in files}).collect()}
    assert {i: r.file_format for i, r in found.items()} == {"1": "csv", "3": "csv", "4": "json", "6": "json", "7": "xml", "9": "xml"}
    first = found["1"]
    assert (first.portfolio_name, first.ticker, first.quantity, first.price, first.provider) == ('a "b", \nc', "", 0.1, None, None)
    assert first.received_at.microsecond == 123456 and found["3"].portfolio_name == " Book "
    assert found["4"].ticker == " " and found["4"].quantity == 1e-17 and found["6"].quantity is None
    assert found["7"].ticker == "" and found["9"].ticker == " <é> " and found["9"].quantity is None
    broken = {r.file_format: r.raw_text for r in store.read(UNREADABLE).collect()}
    assert "many" in broken["csv"] and '"5"' in broken["json"] and "few" in broken["xml"]

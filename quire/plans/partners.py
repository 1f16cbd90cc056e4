"""Partner bookshops across loads: their place on the map, who is who, and the end of their personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import comparable, strip_ws
from quire.operators.components import components
from quire.plans.extract import geocode_fields
from quire.plans.layers import PARTNER_LOAD, replace_snapshot, read_snapshot
from quire.sources.tables import LIBRAIRIES_RAW, Warehouse

CONTACTS = ["contact_nom", "contact_email", "contact_telephone"]


# ------------------------------------------------------------------ addresses
def address_forms(shops: DataFrame) -> DataFrame:
    """nom_librairie, form and names_town: the texts by which a geocoder may have been asked for each shop.

    That is the street address, alone or followed by the town, by town and postal code, or by postal code and town.
    A form with a missing or blank part is left out.
    """
    street, town, code = (F.when(comparable(c) != "", comparable(c)) for c in ("adresse", "ville", "code_postal"))
    form = lambda names_town, *parts: F.struct(F.concat(*[p for part in parts for p in (F.lit(" "), part)][1:]).alias("form"), F.lit(names_town).alias("names_town"))
    forms = F.array_distinct(F.array(form(False, street), form(True, street, town), form(True, street, town, code), form(True, street, code, town)))
    return shops.select("nom_librairie", F.explode(forms).alias("f")).select("nom_librairie", "f.*").filter("form is not null")


def partner_locations(shops: DataFrame, geocoding_raw: DataFrame) -> DataFrame:
    """One map position for each shop (a row of ``silver_partners_latest``); NULL if no geocode fits.

    A geocode that names the town wins over one for the street address alone, then the latest wins.
    """
    # For one address text only the latest geocode can win, so the join never multiplies rows.
    latest = (geocoding_raw.filter("latitude is not null and longitude is not null and address is not null")
              .groupBy(comparable("address").alias("form"))
              .agg(F.max_by(F.struct(F.col("_seq").alias("geocode_seq"), "city", "postal_code", "latitude", "longitude"), "_seq").alias("geocode")))
    best = (address_forms(shops).join(latest, "form").groupBy("nom_librairie")
            .agg(F.max_by("geocode", F.struct("names_town", "geocode.geocode_seq")).alias("geocode")))
    return shops.join(best, "nom_librairie", "left").select("nom_librairie", "adresse", "ville", "geocode.*")


def geocoder_worklist(shops: DataFrame, geocoder_replies: DataFrame) -> DataFrame:
    """Shops with a street address and a town that no reply of the geocoder has placed, and what came of asking so far."""
    loaded = geocode_fields(geocoder_replies).filter("reason is null and latitude is not null and longitude is not null").select("request_id", F.lit(True).alias("located"))
    asked = (geocoder_replies.filter("address is not null").select("request_id", "address", "requested_at", "status").join(loaded, "request_id", "left")
             .groupBy(comparable("address").alias("form"))
             .agg(F.count("*").alias("attempts"), F.max(F.struct("requested_at", "request_id", "status")).alias("last"), F.coalesce(F.bool_or("located"), F.lit(False)).alias("located")))
    known = (address_forms(shops).select("nom_librairie", "form").distinct().join(asked, "form").groupBy("nom_librairie")
             .agg(F.sum("attempts").alias("attempts"), F.max("last").alias("last"), F.bool_or("located").alias("located")))
    named = shops.filter((comparable("adresse") != "") & (comparable("ville") != ""))
    return named.join(known, "nom_librairie", "left").filter(~F.coalesce("located", F.lit(False))).select(
        "nom_librairie", F.concat_ws(" ", strip_ws("adresse"), strip_ws("ville")).alias("request_text"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"), F.col("last.status").alias("last_status"))


# ------------------------------------------------------------------ identities
def partner_identities(librairies_raw: DataFrame) -> DataFrame:
    """_seq and partner_id of every bronze row: the smallest ``_seq`` of all rows of the same partner.

    Rows are of one partner if they share the e-mail, name and town, or street address and postal code, or if a chain
    of such rows connects them.  Each shared value links its rows to the first of them, so a value that many rows
    share gives no more links than rows.
    """
    def value(*columns: str) -> Column:
        parts = [comparable(c) for c in columns]
        filled = parts[0] != ""
        for part in parts[1:]:
            filled = filled & (part != "")
        return F.when(filled, F.struct(F.lit("/".join(columns)).alias("kind"), F.array(*parts).alias("texts")))

    values = F.array_compact(F.array(value("contact_email"), value("nom_librairie", "ville"), value("adresse", "code_postal")))
    shared = librairies_raw.select("_seq", F.explode(values).alias("value"))
    first = shared.groupBy("value").agg(F.min("_seq").alias("first"))
    groups = components(shared.join(first, "value").select("_seq", "first").filter("_seq <> first"))
    return librairies_raw.select("_seq").join(groups.withColumnRenamed("node", "_seq"), "_seq", "left").select(
        "_seq", F.coalesce("component", "_seq").alias("partner_id"))


# ------------------------------------------------------------------ personal data
def _cleared(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(None).cast("string") for name in CONTACTS})


def expire_partner_contacts(wh: Warehouse, before: str = "2025-01-01 00:00:00") -> DataFrame:
    """Clear contact names, e-mails and telephones of partner rows ingested before ``before`` (UTC) and return the stored table.

    Only parts of the bronze table that hold such rows are written anew, and the new table replaces the old one in one
    step; then the last load's snapshot follows.  Parts and snapshots of older versions stay on disk with the personal
    data: delete those that ``Warehouse.files(...).unused()`` lists.
    """
    due = (F.col("ingestion_date") < F.lit(f"{before}Z").cast("timestamp")) & F.coalesce(*CONTACTS).isNotNull()
    base = wh.files("bronze", "librairies_raw").current()
    old = wh.read("bronze", "librairies_raw", version=base).filter(due)
    if not old.isEmpty():
        wh.merge("bronze", "librairies_raw", "_seq", old, _cleared(old), base)
    snapshot = read_snapshot(wh, "partners", PARTNER_LOAD)
    if not snapshot.filter(due).isEmpty():
        replace_snapshot(wh, "partners", snapshot.filter(~due).unionByName(_cleared(snapshot.filter(due))))
    return wh.read("bronze", "librairies_raw").select(LIBRAIRIES_RAW.names)

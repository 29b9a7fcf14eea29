-- stg_suppliers: one typed row per landed row.
SELECT supplier_id, name AS supplier_name, country AS supplier_country,
       lower(contact_email) AS contact_email, _loaded_at, _source
FROM lnd_suppliers

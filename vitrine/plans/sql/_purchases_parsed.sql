-- Landed purchase lines: NA tokens null, ids, time and amount parsed, product as written.
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(ia, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND TRY_CAST(ia AS DECIMAL(38,18)) = floor(TRY_CAST(ia AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST(ia AS DECIMAL(38,18)) AS BIGINT) END AS id_achat,
  CASE WHEN regexp_full_match(ic, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND TRY_CAST(ic AS DECIMAL(38,18)) = floor(TRY_CAST(ic AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST(ic AS DECIMAL(38,18)) AS BIGINT) END AS id_client,
  CASE WHEN regexp_full_match(da, '\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(da AS TIMESTAMP) END AS date_achat,
  CASE WHEN regexp_full_match(mo, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(mo AS DOUBLE)) THEN TRY_CAST(mo AS DOUBLE) END AS montant,
  produit
FROM (
  SELECT source_file, line_no,
    trim(CASE WHEN id_achat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id_achat END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS ia,
    trim(CASE WHEN id_client IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id_client END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS ic,
    trim(CASE WHEN date_achat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date_achat END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS da,
    trim(CASE WHEN montant IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE montant END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS mo,
    CASE WHEN produit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE produit END AS produit
  FROM raw_purchases
)

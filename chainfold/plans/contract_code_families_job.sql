-- Contracts of equal code and the calls they received, latest landing per hash.
WITH latest AS (
    SELECT DISTINCT ON (hash) * FROM chain_txs ORDER BY hash, loaded_at DESC
), c AS (
    SELECT DISTINCT ON (address) address, block_number, lower(bytecode) AS code FROM chain_contracts WHERE bytecode IS NOT NULL
), f AS (
    SELECT address, first_value(address) OVER (PARTITION BY code ORDER BY block_number, address) AS first_address FROM c
), calls AS (
    SELECT first_address, address, from_address, CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value FROM latest JOIN f ON to_address = address
), totals AS (
    SELECT first_address, count(DISTINCT address) AS called_contracts, count(*) AS calls, count(DISTINCT from_address) AS callers, sum(value) AS total_value
    FROM calls GROUP BY first_address
), sizes AS (
    SELECT first_address, count(*) AS contracts FROM f GROUP BY first_address
)
SELECT first_address, contracts, coalesce(called_contracts, 0) AS called_contracts, coalesce(calls, 0) AS calls,
       coalesce(callers, 0) AS callers, coalesce(total_value, 0)::DECIMAL(38,0) AS total_value
FROM sizes LEFT JOIN totals USING (first_address)

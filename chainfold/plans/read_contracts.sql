-- Contract addresses, one per exported row.
SELECT address FROM chain_contracts

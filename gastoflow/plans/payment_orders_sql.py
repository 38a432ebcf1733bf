"""Reference SQL (DuckDB dialect) for ``payment_orders``, over the tables registered as views."""

from gastoflow.plans.reference_sql import SILVER_CTES, k

PAYMENT_ORDER_RECONCILIATION_SQL = f"""
WITH {SILVER_CTES},
sides AS (
    SELECT {k('id_viagem')} AS tk, trim(tipo_pagamento, ' ') AS spelled, valor AS paid, NULL AS ordered, 1 AS p, 0 AS o FROM silver_payments
    UNION ALL
    SELECT {k('id_viagem')}, trim(tipo_pagamento, ' '), NULL, valor, 0, 1 FROM ordens_bancarias
    WHERE trim(tipo_pagamento, ' ') <> '' AND {k('id_viagem')} IN (SELECT tk FROM trip_keys)),
shown AS (SELECT *, min(spelled) OVER (PARTITION BY {k('spelled')}) AS tipo FROM sides),
sums AS (SELECT tk, tipo, sum(p) AS qp, coalesce(sum(paid), 0) AS paid, sum(o) AS qo, coalesce(sum(ordered), 0) AS ordered FROM shown GROUP BY ALL),
copies AS (SELECT *, count(*) AS n FROM raw_pagamento GROUP BY ALL HAVING count(*) > 1),
excess AS (SELECT {k('id_viagem')} AS tk, {k("trim(tipo_pagamento, ' ')")} AS ty,
                  sum((n - 1) * try_cast(replace(replace(trim(valor, ' '), '.', ''), ',', '.') AS DECIMAL(10,2))) AS excess FROM copies GROUP BY ALL)
SELECT t.id_viagem, tipo, qp::BIGINT AS qtd_pagamentos, paid::DECIMAL(20,2) AS total_pago, qo::BIGINT AS qtd_ordens,
       ordered::DECIMAL(22,2) AS total_ordens, (paid - ordered)::DECIMAL(23,2) AS diferenca,
       CASE WHEN qo = 0 THEN 'sem_ordem' WHEN qp = 0 THEN 'sem_pagamento' WHEN paid - ordered = excess THEN 'linha_repetida' ELSE 'valor' END AS motivo
FROM sums s JOIN silver_trips t ON {k('t.id_viagem')} = s.tk LEFT JOIN excess e ON e.tk = s.tk AND e.ty = {k('tipo')}
WHERE paid <> ordered OR qp = 0 OR qo = 0
"""

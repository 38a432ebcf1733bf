"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the Raw tables registered as views
(``raw_viagem``, ``raw_pagamento``, ``raw_passagem``, ``raw_trecho``,
``landing_archives``).  The test suite runs them in DuckDB and compares the
results with the Spark jobs.  They share the Silver rules through
``SILVER_CTES``; the case-, accent- and trailing-space-blind comparison is
stood in by ``lower(strip_accents(rtrim(x, ' ')))``, which agrees with the ICU
collation on the accented Latin letters this feed uses.  Exact means are
computed in integer cents and rounded half away from zero, as Spark's decimal
rounding does.
"""

from __future__ import annotations


def k(x: str) -> str:
    """Collation stand-in key of expression ``x``."""
    return f"lower(strip_accents(rtrim({x}, ' ')))"


def _text(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def _amount(x: str) -> str:
    norm = f"replace(replace(trim({x}, ' '), '.', ''), ',', '.')"
    return (f"CASE WHEN regexp_full_match({norm}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN try_cast({norm} AS DECIMAL(10,2)) END")


def _date(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def _seq(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN try_cast({t} AS INTEGER) END"


def exact_mean(total_cents: str, n: str, scale: int = 6, precision: int = 16) -> str:
    """Mean of an exact cents total over ``n``, rounded half away from zero."""
    f = 10 ** (scale - 2)
    num = f"(abs({total_cents})::HUGEINT * {2 * f} + {n})"
    return (f"CASE WHEN {n} > 0 THEN (sign({total_cents}) * ({num} // (2 * {n})))::DECIMAL(38,0) "
            f"/ {10 ** scale} END::DECIMAL({precision},{scale})")


def brl(x: str) -> str:
    return f"'R$ ' || translate(format('{{:,.2f}}', round({x}, 2)), ',.', '.,')"


SILVER_CTES = f"""
silver_viagem AS (
    SELECT id_viagem,
           {_text('num_proposta')} AS num_proposta, {_text('situacao')} AS situacao,
           {_text('viagem_urgente')} AS viagem_urgente,
           {_text('cod_orgao_superior')} AS cod_orgao_superior,
           {_text('nome_orgao_superior')} AS nome_orgao_superior,
           {_text('nome_viajante')} AS nome_viajante, {_text('cargo')} AS cargo,
           {_date('data_inicio')} AS data_inicio, {_date('data_fim')} AS data_fim,
           {_text('destinos')} AS destinos, {_text('motivo')} AS motivo,
           {_amount('valor_diarias')} AS valor_diarias,
           {_amount('valor_passagens')} AS valor_passagens,
           {_amount('valor_devolucao')} AS valor_devolucao,
           {_amount('valor_outros_gastos')} AS valor_outros_gastos
    FROM raw_viagem
    WHERE {_text('id_viagem')} IS NOT NULL AND {_text('nome_orgao_superior')} IS NOT NULL
),
silver_trips AS (
    SELECT *,
           (coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0)
            + coalesce(valor_outros_gastos, 0) - coalesce(valor_devolucao, 0))::DECIMAL(12,2)
               AS valor_total,
           CAST(date_diff('day', data_inicio, data_fim) AS INTEGER) AS duracao_dias
    FROM silver_viagem
),
trip_keys AS (SELECT DISTINCT {k('id_viagem')} AS tk FROM silver_trips),
silver_payments AS (
    SELECT id_viagem, {_text('num_proposta')} AS num_proposta,
           {_text('nome_orgao_pagador')} AS nome_orgao_pagador,
           {_text('nome_ug_pagadora')} AS nome_ug_pagadora,
           trim(tipo_pagamento, ' ') AS tipo_pagamento, {_amount('valor')} AS valor
    FROM raw_pagamento
    WHERE {_text('tipo_pagamento')} IS NOT NULL AND {k('id_viagem')} IN (SELECT tk FROM trip_keys)
),
silver_tickets AS (
    SELECT id_viagem, {_text('meio_transporte')} AS meio_transporte,
           {_text('pais_origem_ida')} AS pais_origem_ida, {_text('uf_origem_ida')} AS uf_origem_ida,
           {_text('cidade_origem_ida')} AS cidade_origem_ida,
           {_text('pais_destino_ida')} AS pais_destino_ida, {_text('uf_destino_ida')} AS uf_destino_ida,
           {_text('cidade_destino_ida')} AS cidade_destino_ida,
           {_amount('valor_passagem')} AS valor_passagem, {_amount('taxa_servico')} AS taxa_servico,
           {_date('data_emissao')} AS data_emissao
    FROM raw_passagem WHERE {k('id_viagem')} IN (SELECT tk FROM trip_keys)
),
silver_legs AS (
    SELECT id_viagem, {_seq('sequencia_trecho')} AS sequencia_trecho,
           {_date('origem_data')} AS origem_data, {_text('origem_uf')} AS origem_uf,
           {_text('origem_cidade')} AS origem_cidade, {_date('destino_data')} AS destino_data,
           {_text('destino_uf')} AS destino_uf, {_text('destino_cidade')} AS destino_cidade,
           {_text('meio_transporte')} AS meio_transporte, {_amount('numero_diarias')} AS numero_diarias
    FROM raw_trecho WHERE {k('id_viagem')} IN (SELECT tk FROM trip_keys)
),
pay_trip AS (
    SELECT p.*, t.nome_orgao_superior AS trip_orgao
    FROM silver_payments p JOIN silver_trips t ON {k('p.id_viagem')} = {k('t.id_viagem')}
)"""


def with_silver(body: str) -> str:
    return f"WITH {SILVER_CTES}\n{body}"


SILVER_TRIPS_SQL = with_silver("SELECT * FROM silver_trips")
SILVER_PAYMENTS_NO_ID_SQL = with_silver("SELECT * FROM silver_payments")
SILVER_TICKETS_NO_ID_SQL = with_silver("SELECT * FROM silver_tickets")
SILVER_LEGS_NO_ID_SQL = with_silver("SELECT * FROM silver_legs")

TOP_AGENCIES_BY_COST_SQL = with_silver(f"""
SELECT min(nome_orgao_superior) AS orgao, sum(valor_total)::DECIMAL(22,2) AS custo_total,
       count(*) AS qtd_viagens, {brl('sum(valor_total)::DECIMAL(22,2)')} AS custo_total_formatado
FROM silver_trips GROUP BY {k('nome_orgao_superior')}
ORDER BY custo_total DESC, orgao LIMIT 5""")

TOP_DESTINATIONS_BY_AVG_COST_SQL = with_silver(f"""
SELECT destino, custo_medio, qtd_viagens, {brl('custo_medio')} AS custo_medio_formatado FROM (
    SELECT min(destinos) AS destino, count(*) AS qtd_viagens,
           {exact_mean('sum(valor_total * 100)::HUGEINT', 'count(*)')} AS custo_medio
    FROM silver_trips WHERE destinos IS NOT NULL GROUP BY {k('destinos')} HAVING count(*) >= 30)
ORDER BY custo_medio DESC, destino LIMIT 3""")

LONGEST_TRIP_SQL = with_silver("""
SELECT id_viagem, nome_orgao_superior, nome_viajante, destinos, data_inicio, data_fim, duracao_dias,
       valor_diarias, valor_passagens, valor_outros_gastos, valor_devolucao, valor_total
FROM silver_trips ORDER BY duracao_dias DESC NULLS LAST, id_viagem LIMIT 1""")

LONGEST_PAID_TRIPS_SQL = with_silver(f"""
SELECT id_viagem, duracao_dias, valor_total, {brl('valor_total')} AS valor_total_formatado,
       CAST(duracao_dias AS VARCHAR) || ' dias' AS rotulo
FROM silver_trips WHERE valor_total > 0 ORDER BY duracao_dias DESC NULLS LAST, id_viagem LIMIT 3""")

GOLD_PAYMENTS_BY_AGENCY_SQL = with_silver(f"""
SELECT min(trip_orgao) AS orgao, count(*) AS qtd_pagamentos, sum(valor)::DECIMAL(20,2) AS total_pago
FROM pay_trip GROUP BY {k('trip_orgao')}""")

TOP_PAYING_AGENCIES_SQL = with_silver(f"""
SELECT orgao, qtd_pagamentos, total_pago, {brl('total_pago')} AS total_pago_formatado FROM (
    SELECT min(trip_orgao) AS orgao, count(*) AS qtd_pagamentos,
           sum(valor)::DECIMAL(20,2) AS total_pago
    FROM pay_trip GROUP BY {k('trip_orgao')})
ORDER BY total_pago DESC NULLS LAST, orgao LIMIT 10""")

AVG_BY_PAYMENT_TYPE_SQL = with_silver(f"""
SELECT tipo, valor_medio, qtd, {brl('valor_medio')} AS valor_medio_formatado FROM (
    SELECT min(tipo_pagamento) AS tipo, count(*) AS qtd,
           {exact_mean('sum(valor * 100)::HUGEINT', 'count(valor)', 6, 14)} AS valor_medio
    FROM silver_payments GROUP BY {k('tipo_pagamento')})
ORDER BY valor_medio DESC NULLS LAST, tipo""")

LEGS_BY_TRANSPORT_MODE_SQL = with_silver(f"""
SELECT min(meio_transporte) AS meio, count(*) AS qtd_trechos FROM silver_legs
WHERE meio_transporte IS NOT NULL GROUP BY {k('meio_transporte')} ORDER BY qtd_trechos DESC, meio""")

TOP_DESTINATION_STATES_SQL = with_silver(f"""
SELECT min(destino_uf) AS uf, count(*) AS qtd_trechos FROM silver_legs
WHERE destino_uf IS NOT NULL GROUP BY {k('destino_uf')} ORDER BY qtd_trechos DESC, uf LIMIT 10""")

TRIP_STATUS_SUMMARY_SQL = with_silver(f"""
SELECT min(situacao) AS situacao, count(*) AS qtd_viagens, sum(valor_total)::DECIMAL(22,2) AS custo_total,
       count(*) FILTER (WHERE valor_total = 0) AS qtd_custo_zero
FROM silver_trips GROUP BY {k('situacao')}""")

COST_BY_JOB_TITLE_SQL = with_silver(f"""
SELECT min(cargo) AS cargo, count(*) AS qtd_viagens, sum(valor_total)::DECIMAL(22,2) AS custo_total,
       {exact_mean('sum(valor_total * 100)::HUGEINT', 'count(*)')} AS custo_medio
FROM silver_trips GROUP BY {k('cargo')}""")

TOP_TRAVELLERS_BY_COST_SQL = with_silver(f"""
SELECT min(nome_viajante) AS nome_viajante, count(*) AS qtd_viagens,
       sum(valor_total)::DECIMAL(22,2) AS custo_total
FROM silver_trips WHERE nome_viajante IS NOT NULL GROUP BY {k('nome_viajante')}
ORDER BY custo_total DESC, nome_viajante LIMIT 10""")

STATE_FLOW_MATRIX_SQL = with_silver(f"""
SELECT o.shown AS origem_uf, d.shown AS destino_uf, count(*) AS qtd_trechos
FROM silver_legs l
JOIN (SELECT {k('origem_uf')} AS key, min(origem_uf) AS shown FROM silver_legs
      WHERE origem_uf IS NOT NULL AND destino_uf IS NOT NULL GROUP BY 1) o ON {k('l.origem_uf')} = o.key
JOIN (SELECT {k('destino_uf')} AS key, min(destino_uf) AS shown FROM silver_legs
      WHERE origem_uf IS NOT NULL AND destino_uf IS NOT NULL GROUP BY 1) d ON {k('l.destino_uf')} = d.key
GROUP BY 1, 2""")

URGENT_TRIP_SHARE_SQL = with_silver(f"""
SELECT min(nome_orgao_superior) AS orgao, count(*) AS qtd_viagens,
       count(*) FILTER (WHERE {k('viagem_urgente')} = 'sim') AS qtd_urgentes,
       count(*) FILTER (WHERE {k('viagem_urgente')} = 'sim') / count(*) AS share
FROM silver_trips GROUP BY {k('nome_orgao_superior')}""")

REFUND_RATE_BY_AGENCY_SQL = with_silver(f"""
SELECT orgao, bruto, devolvido, CASE WHEN bruto <> 0 THEN devolvido::DOUBLE / bruto::DOUBLE END AS taxa
FROM (SELECT min(nome_orgao_superior) AS orgao,
             sum(coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0)
                 + coalesce(valor_outros_gastos, 0))::DECIMAL(22,2) AS bruto,
             sum(coalesce(valor_devolucao, 0))::DECIMAL(20,2) AS devolvido
      FROM silver_trips GROUP BY {k('nome_orgao_superior')})""")

AGENCY_DURATION_STATS_SQL = with_silver(f"""
SELECT min(nome_orgao_superior) AS orgao, count(duracao_dias) AS qtd_com_duracao,
       count(*) - count(duracao_dias) AS qtd_sem_duracao, avg(duracao_dias)::DOUBLE AS duracao_media,
       max(duracao_dias) AS duracao_max, count(*) FILTER (WHERE duracao_dias < 0) AS qtd_negativas
FROM silver_trips GROUP BY {k('nome_orgao_superior')}""")

UNPAID_TRIPS_SQL = with_silver(f"""
SELECT id_viagem, nome_orgao_superior, data_inicio, valor_total FROM silver_trips t
WHERE valor_total > 0 AND {k('t.id_viagem')} NOT IN (SELECT {k('id_viagem')} FROM silver_payments)""")

TRIP_LEG_COUNTS_SQL = with_silver(f"""
SELECT qtd_trechos, count(*) AS qtd_viagens FROM (
    SELECT t.id_viagem, count(l.id_viagem) AS qtd_trechos
    FROM silver_trips t LEFT JOIN silver_legs l ON {k('t.id_viagem')} = {k('l.id_viagem')}
    GROUP BY t.id_viagem)
GROUP BY qtd_trechos""")

TICKET_ROUTE_FARES_SQL = with_silver(f"""
SELECT o.shown AS uf_origem, d.shown AS uf_destino, count(*) AS qtd_passagens,
       coalesce(sum(valor_passagem), 0)::DECIMAL(20,2) AS total_tarifa,
       coalesce(sum(taxa_servico), 0)::DECIMAL(20,2) AS total_taxa,
       {exact_mean('sum(valor_passagem * 100)::HUGEINT', 'count(valor_passagem)', 6, 14)} AS tarifa_media
FROM silver_tickets p
JOIN (SELECT {k('uf_origem_ida')} AS key, min(uf_origem_ida) AS shown FROM silver_tickets
      WHERE uf_origem_ida IS NOT NULL AND uf_destino_ida IS NOT NULL GROUP BY 1) o
  ON {k('p.uf_origem_ida')} = o.key
JOIN (SELECT {k('uf_destino_ida')} AS key, min(uf_destino_ida) AS shown FROM silver_tickets
      WHERE uf_origem_ida IS NOT NULL AND uf_destino_ida IS NOT NULL GROUP BY 1) d
  ON {k('p.uf_destino_ida')} = d.key
GROUP BY 1, 2""")

PAYMENTS_BY_PAYING_UNIT_SQL = with_silver(f"""
SELECT min(nome_ug_pagadora) AS unidade, count(*) AS qtd_pagamentos,
       sum(valor)::DECIMAL(20,2) AS total_pago, count(DISTINCT {k('id_viagem')}) AS qtd_viagens
FROM silver_payments WHERE nome_ug_pagadora IS NOT NULL GROUP BY {k('nome_ug_pagadora')}""")

DUPLICATE_PAYMENT_LINES_SQL = with_silver(f"""
SELECT id_viagem, tipo_pagamento, valor, copies,
       ({_amount('valor')} * (copies - 1))::DECIMAL(20,2) AS excess_amount
FROM (SELECT *, count(*) AS copies FROM raw_pagamento
      WHERE {_text('tipo_pagamento')} IS NOT NULL AND {k('id_viagem')} IN (SELECT tk FROM trip_keys)
      GROUP BY ALL HAVING count(*) >= 2)""")

ORPHAN_CHILD_ROWS_SQL = with_silver(f"""
SELECT 'raw_pagamento' AS table_name, id_viagem, count(*) AS rows FROM raw_pagamento
WHERE {k('id_viagem')} NOT IN (SELECT tk FROM trip_keys) GROUP BY id_viagem
UNION ALL
SELECT 'raw_passagem', id_viagem, count(*) FROM raw_passagem
WHERE {k('id_viagem')} NOT IN (SELECT tk FROM trip_keys) GROUP BY id_viagem
UNION ALL
SELECT 'raw_trecho', id_viagem, count(*) FROM raw_trecho
WHERE {k('id_viagem')} NOT IN (SELECT tk FROM trip_keys) GROUP BY id_viagem""")

TRIP_DESTINATIONS_EXPLODED_SQL = with_silver("""
SELECT id_viagem, CAST(row_number() OVER (PARTITION BY id_viagem ORDER BY pos) AS INTEGER) AS posicao,
       destino
FROM (SELECT id_viagem, pos, trim(parts[pos], ' ') AS destino
      FROM (SELECT id_viagem, parts, generate_subscripts(parts, 1) AS pos
            FROM (SELECT id_viagem, string_split(destinos, ',') AS parts FROM silver_trips
                  WHERE destinos IS NOT NULL)))
WHERE destino <> ''""")

ARCHIVE_DELIVERY_LOG_SQL = """
SELECT archive_path,
       make_date(CAST(regexp_extract(archive_path, 'landing/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER),
                 CAST(regexp_extract(archive_path, 'landing/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER), 1)
           AS batch_month,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS deliveries,
       CAST(date_diff('day', make_date(
           CAST(regexp_extract(archive_path, 'landing/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER),
           CAST(regexp_extract(archive_path, 'landing/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER), 1)
           + INTERVAL 1 MONTH, CAST(min(received_at) AS DATE)) AS INTEGER) AS days_after_month
FROM landing_archives GROUP BY archive_path"""

AGENCY_COST_RECONCILIATION_SQL = with_silver(f"""
SELECT t.orgao, t.qtd_viagens, t.custo_viagens, coalesce(p.qtd_pagamentos, 0) AS qtd_pagamentos,
       coalesce(p.total_pago, 0)::DECIMAL(20,2) AS total_pago,
       (coalesce(p.total_pago, 0) - t.custo_viagens)::DECIMAL(23,2) AS diferenca
FROM (SELECT {k('nome_orgao_superior')} AS key, min(nome_orgao_superior) AS orgao, count(*) AS qtd_viagens,
             sum(valor_total)::DECIMAL(22,2) AS custo_viagens FROM silver_trips GROUP BY 1) t
LEFT JOIN (SELECT {k('trip_orgao')} AS key, count(*) AS qtd_pagamentos,
                  sum(valor)::DECIMAL(20,2) AS total_pago FROM pay_trip GROUP BY 1) p USING (key)""")

PAYER_AGENCY_MISMATCH_SQL = with_silver(f"""
SELECT a.shown AS orgao_viagem, b.shown AS orgao_pagador, count(*) AS qtd_pagamentos,
       sum(m.valor)::DECIMAL(20,2) AS total_pago
FROM (SELECT * FROM pay_trip WHERE nome_orgao_pagador IS NOT NULL
        AND {k('nome_orgao_pagador')} <> {k('trip_orgao')}) m
JOIN (SELECT {k('trip_orgao')} AS key, min(trip_orgao) AS shown FROM pay_trip
      WHERE nome_orgao_pagador IS NOT NULL AND {k('nome_orgao_pagador')} <> {k('trip_orgao')}
      GROUP BY 1) a ON {k('m.trip_orgao')} = a.key
JOIN (SELECT {k('nome_orgao_pagador')} AS key, min(nome_orgao_pagador) AS shown FROM pay_trip
      WHERE nome_orgao_pagador IS NOT NULL AND {k('nome_orgao_pagador')} <> {k('trip_orgao')}
      GROUP BY 1) b ON {k('m.nome_orgao_pagador')} = b.key
GROUP BY 1, 2""")

PAYMENT_TYPE_BY_AGENCY_SQL = with_silver(f"""
SELECT min(trip_orgao) AS orgao,
       coalesce(sum(valor) FILTER (WHERE {k('tipo_pagamento')} = 'diarias'), 0)::DECIMAL(20,2) AS diarias,
       coalesce(sum(valor) FILTER (WHERE {k('tipo_pagamento')} = 'passagem'), 0)::DECIMAL(20,2) AS passagens,
       coalesce(sum(valor) FILTER (WHERE {k('tipo_pagamento')} = 'restituicao'), 0)::DECIMAL(20,2)
           AS restituicoes,
       coalesce(sum(valor) FILTER (WHERE {k('tipo_pagamento')} NOT IN ('diarias', 'passagem', 'restituicao')),
                0)::DECIMAL(20,2) AS outros
FROM pay_trip GROUP BY {k('trip_orgao')}""")

LEG_PER_DIEM_RATE_SQL = with_silver(f"""
SELECT t.id_viagem, sum(l.numero_diarias)::DECIMAL(20,2) AS dias_trechos, t.valor_diarias,
       CASE WHEN sum(l.numero_diarias) <> 0
            THEN t.valor_diarias::DOUBLE / sum(l.numero_diarias)::DOUBLE END AS valor_por_dia
FROM silver_trips t JOIN silver_legs l ON {k('t.id_viagem')} = {k('l.id_viagem')}
GROUP BY t.id_viagem, t.valor_diarias""")

TICKET_ADVANCE_DAYS_SQL = with_silver(f"""
SELECT min(t.nome_orgao_superior) AS orgao, count(*) AS qtd_passagens,
       avg(date_diff('day', p.data_emissao, t.data_inicio))::DOUBLE AS media_dias,
       (count(*) FILTER (WHERE date_diff('day', p.data_emissao, t.data_inicio) < 10)) / count(*)
           AS share_menos_10
FROM silver_tickets p JOIN silver_trips t ON {k('p.id_viagem')} = {k('t.id_viagem')}
WHERE p.data_emissao IS NOT NULL AND t.data_inicio IS NOT NULL
GROUP BY {k('t.nome_orgao_superior')}""")

LEGS_BY_MONTH_AND_MODE_SQL = with_silver(f"""
SELECT l.mes, m.shown AS meio, count(*) AS qtd_trechos,
       coalesce(sum(l.numero_diarias), 0)::DECIMAL(20,2) AS dias_diarias
FROM (SELECT *, CAST(date_trunc('month', origem_data) AS DATE) AS mes FROM silver_legs
      WHERE origem_data IS NOT NULL) l
LEFT JOIN (SELECT {k('meio_transporte')} AS key, min(meio_transporte) AS shown FROM silver_legs
           WHERE origem_data IS NOT NULL AND meio_transporte IS NOT NULL GROUP BY 1) m
  ON {k('l.meio_transporte')} = m.key
GROUP BY 1, 2""")

EARLY_START_TRIPS_SQL = with_silver(f"""
SELECT a.shown AS orgao, CAST(date_trunc('month', e.data_inicio) AS DATE) AS mes, count(*) AS qtd_viagens,
       sum(e.valor_total)::DECIMAL(22,2) AS custo_total
FROM (SELECT * FROM silver_trips WHERE data_inicio < DATE '2025-01-01') e
JOIN (SELECT {k('nome_orgao_superior')} AS key, min(nome_orgao_superior) AS shown FROM silver_trips
      WHERE data_inicio < DATE '2025-01-01' GROUP BY 1) a ON {k('e.nome_orgao_superior')} = a.key
GROUP BY 1, 2""")

AGENCY_MONTHLY_COSTS_SQL = with_silver(f"""
SELECT orgao, mes, qtd_viagens, custo_total,
       CAST(rank() OVER (PARTITION BY mes ORDER BY custo_total DESC) AS INTEGER) AS posicao
FROM (SELECT a.shown AS orgao, CAST(date_trunc('month', e.data_inicio) AS DATE) AS mes,
             count(*) AS qtd_viagens, sum(e.valor_total)::DECIMAL(22,2) AS custo_total
      FROM (SELECT * FROM silver_trips WHERE data_inicio IS NOT NULL) e
      JOIN (SELECT {k('nome_orgao_superior')} AS key, min(nome_orgao_superior) AS shown FROM silver_trips
            WHERE data_inicio IS NOT NULL GROUP BY 1) a ON {k('e.nome_orgao_superior')} = a.key
      GROUP BY 1, 2)""")

AGENCY_CUMULATIVE_SPEND_SQL = with_silver(f"""
SELECT orgao, dia, custo_dia,
       sum(custo_dia) OVER (PARTITION BY orgao ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           ::DECIMAL(22,2) AS custo_acumulado
FROM (SELECT a.shown AS orgao, e.data_inicio AS dia, sum(e.valor_total)::DECIMAL(22,2) AS custo_dia
      FROM (SELECT * FROM silver_trips WHERE data_inicio IS NOT NULL) e
      JOIN (SELECT {k('nome_orgao_superior')} AS key, min(nome_orgao_superior) AS shown FROM silver_trips
            WHERE data_inicio IS NOT NULL GROUP BY 1) a ON {k('e.nome_orgao_superior')} = a.key
      GROUP BY 1, 2)""")

INTERNATIONAL_LEGS_SQL = with_silver(f"""
SELECT p.shown AS pais, m.shown AS meio, count(*) AS qtd_trechos
FROM (SELECT trim(pais_destino, ' ') AS pais, {_text('meio_transporte')} AS meio FROM raw_trecho
      WHERE {k('id_viagem')} IN (SELECT tk FROM trip_keys)) l
JOIN (SELECT {k('pais')} AS key, min(pais) AS shown FROM (
        SELECT trim(pais_destino, ' ') AS pais FROM raw_trecho WHERE {k('id_viagem')} IN (SELECT tk FROM trip_keys))
      WHERE pais <> '' AND {k('pais')} <> 'brasil' GROUP BY 1) p ON {k('l.pais')} = p.key
LEFT JOIN (SELECT {k('meio')} AS key, min(meio) AS shown FROM (
        SELECT trim(pais_destino, ' ') AS pais, {_text('meio_transporte')} AS meio FROM raw_trecho
        WHERE {k('id_viagem')} IN (SELECT tk FROM trip_keys))
      WHERE pais <> '' AND {k('pais')} <> 'brasil' AND meio IS NOT NULL GROUP BY 1) m ON {k('l.meio')} = m.key
WHERE l.pais <> '' AND {k('l.pais')} <> 'brasil'
GROUP BY 1, 2""")

AGENCY_NAME_VARIANTS_SQL = with_silver(f"""
SELECT min(spelling) OVER (PARTITION BY {k('spelling')}) AS orgao, spelling, trips,
       CAST(count(*) OVER (PARTITION BY {k('spelling')}) AS INTEGER) AS variants
FROM (SELECT nome_orgao_superior AS spelling, count(*) AS trips FROM silver_trips GROUP BY 1)""")

DAILY_TRIPS_IN_PROGRESS_SQL = with_silver("""
SELECT CAST(d.dia AS DATE) AS dia, count(t.id_viagem) AS viagens_em_curso
FROM (SELECT unnest(generate_series(min(data_inicio), max(data_fim), INTERVAL 1 DAY)) AS dia
      FROM silver_trips WHERE data_inicio IS NOT NULL AND data_fim IS NOT NULL AND data_fim >= data_inicio) d
LEFT JOIN (SELECT * FROM silver_trips WHERE data_inicio IS NOT NULL AND data_fim IS NOT NULL
           AND data_fim >= data_inicio) t ON CAST(d.dia AS DATE) BETWEEN t.data_inicio AND t.data_fim
GROUP BY 1""")

TRAVELLER_OVERLAPPING_TRIPS_SQL = with_silver(f"""
SELECT least(a.nome_viajante, b.nome_viajante) AS nome_viajante, a.id_viagem AS id_viagem_a,
       b.id_viagem AS id_viagem_b,
       CAST(date_diff('day', greatest(a.data_inicio, b.data_inicio), least(a.data_fim, b.data_fim)) + 1
            AS INTEGER) AS dias_comuns
FROM silver_trips a JOIN silver_trips b
  ON {k('a.nome_viajante')} = {k('b.nome_viajante')} AND a.id_viagem < b.id_viagem
 AND greatest(a.data_inicio, b.data_inicio) <= least(a.data_fim, b.data_fim)
WHERE a.data_fim >= a.data_inicio AND b.data_fim >= b.data_inicio""")

SILVER_DROPPED_ROWS_SQL = with_silver(f"""
SELECT 'raw_viagem' AS table_name,
       CASE WHEN {_text('id_viagem')} IS NULL THEN 'blank_id' ELSE 'blank_agency' END AS reason,
       count(*) AS rows
FROM raw_viagem WHERE {_text('id_viagem')} IS NULL OR {_text('nome_orgao_superior')} IS NULL GROUP BY 2
UNION ALL
SELECT 'raw_pagamento', CASE WHEN {_text('id_viagem')} IS NULL THEN 'blank_id'
                             WHEN {_text('tipo_pagamento')} IS NULL THEN 'blank_type' ELSE 'orphan' END, count(*)
FROM raw_pagamento WHERE {_text('id_viagem')} IS NULL OR {_text('tipo_pagamento')} IS NULL
   OR {k('id_viagem')} NOT IN (SELECT tk FROM trip_keys) GROUP BY 2
UNION ALL
SELECT 'raw_passagem', CASE WHEN {_text('id_viagem')} IS NULL THEN 'blank_id' ELSE 'orphan' END, count(*)
FROM raw_passagem WHERE {k('id_viagem')} NOT IN (SELECT tk FROM trip_keys) GROUP BY 2
UNION ALL
SELECT 'raw_trecho', CASE WHEN {_text('id_viagem')} IS NULL THEN 'blank_id' ELSE 'orphan' END, count(*)
FROM raw_trecho WHERE {k('id_viagem')} NOT IN (SELECT tk FROM trip_keys) GROUP BY 2""")

DESTINATION_CITY_COSTS_SQL = with_silver(f"""
SELECT min(destino) AS destino, count(DISTINCT id_viagem) AS trips, sum(mentions)::BIGINT AS mentions,
       {exact_mean('sum(valor_total * 100)::HUGEINT', 'count(*)')} AS custo_medio
FROM (SELECT {k('destino')} AS key, min(destino) AS destino, id_viagem, count(*) AS mentions,
             any_value(valor_total) AS valor_total
      FROM (SELECT id_viagem, valor_total, trim(parts[pos], ' ') AS destino
            FROM (SELECT id_viagem, valor_total, parts, generate_subscripts(parts, 1) AS pos
                  FROM (SELECT id_viagem, valor_total, string_split(destinos, ',') AS parts
                        FROM silver_trips WHERE destinos IS NOT NULL)))
      WHERE destino <> '' GROUP BY 1, id_viagem)
GROUP BY key""")

TRIP_COST_OUTLIERS_SQL = with_silver(f"""
SELECT id_viagem, a.orgao, valor_total, (valor_total::DOUBLE - media) / desvio AS z
FROM silver_trips t JOIN (
    SELECT {k('nome_orgao_superior')} AS key, min(nome_orgao_superior) AS orgao,
           avg(valor_total::DOUBLE) AS media, stddev_pop(valor_total::DOUBLE) AS desvio
    FROM silver_trips GROUP BY 1) a ON {k('t.nome_orgao_superior')} = a.key
WHERE desvio > 0 AND (valor_total::DOUBLE - media) / desvio > 3""")

LEG_CHAIN_BREAKS_SQL = with_silver(f"""
SELECT id_viagem, sequencia_trecho, nxt.s AS proxima_sequencia, destino_cidade,
       nxt.c AS proxima_origem_cidade FROM (
    SELECT id_viagem, sequencia_trecho, destino_cidade, destino_uf,
           min({{'s': sequencia_trecho, 'c': origem_cidade, 'u': origem_uf}}) OVER (
               PARTITION BY {k('id_viagem')} ORDER BY sequencia_trecho
               RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
    FROM silver_legs WHERE sequencia_trecho IS NOT NULL)
WHERE nxt IS NOT NULL AND (
      (destino_cidade IS NOT NULL AND nxt.c IS NOT NULL AND {k('destino_cidade')} <> {k('nxt.c')})
   OR (destino_uf IS NOT NULL AND nxt.u IS NOT NULL AND {k('destino_uf')} <> {k('nxt.u')}))""")


TRIP_KEY_VIOLATIONS_SQL = with_silver(f"""
SELECT min(id_viagem) AS id_viagem, count(*) AS rows FROM silver_trips
GROUP BY {k('id_viagem')} HAVING count(*) > 1""")

LEG_SEQUENCE_VIOLATIONS_SQL = with_silver(f"""
SELECT min(id_viagem) AS id_viagem, sequencia_trecho, count(*) AS rows FROM silver_legs
WHERE sequencia_trecho IS NOT NULL GROUP BY {k('id_viagem')}, sequencia_trecho HAVING count(*) > 1""")

NEGATIVE_AMOUNT_VIOLATIONS_SQL = with_silver("""
SELECT 'silver_viagem' AS table_name, 'valor_diarias' AS column_name, id_viagem, valor_diarias AS value
FROM silver_trips WHERE valor_diarias < 0
UNION ALL SELECT 'silver_pagamento', 'valor', id_viagem, valor FROM silver_payments WHERE valor < 0
UNION ALL SELECT 'silver_passagem', 'valor_passagem', id_viagem, valor_passagem FROM silver_tickets
          WHERE valor_passagem < 0
UNION ALL SELECT 'silver_passagem', 'taxa_servico', id_viagem, taxa_servico FROM silver_tickets
          WHERE taxa_servico < 0
UNION ALL SELECT 'silver_trecho', 'numero_diarias', id_viagem, numero_diarias FROM silver_legs
          WHERE numero_diarias < 0""")


def _quality_profile_sql() -> str:
    from gastoflow.schemas import (
        AMOUNT_COLUMNS, DATE_COLUMNS, NON_NEGATIVE_COLUMNS, RAW_TABLES, UNSIGNED_COLUMNS,
    )
    parts = []
    for table in RAW_TABLES:
        blank_id = f"{_text('id_viagem')} IS NULL"
        orphan = f"{k('id_viagem')} NOT IN (SELECT tk FROM trip_keys)"
        if table == "raw_viagem":
            reason = f"CASE WHEN {blank_id} THEN 'blank_id' WHEN {_text('nome_orgao_superior')} IS NULL THEN 'blank_agency' END"
        elif table == "raw_pagamento":
            reason = (f"CASE WHEN {blank_id} THEN 'blank_id' WHEN {_text('tipo_pagamento')} IS NULL "
                      f"THEN 'blank_type' WHEN {orphan} THEN 'orphan' END")
        else:
            reason = f"CASE WHEN {blank_id} THEN 'blank_id' WHEN {orphan} THEN 'orphan' END"
        bad = ([f"(trim({c}, ' ') <> '' AND ({_amount(c)}) IS NULL)" for c in AMOUNT_COLUMNS[table]]
               + [f"(trim({c}, ' ') <> '' AND ({_date(c)}) IS NULL)" for c in DATE_COLUMNS[table]]
               + [f"(trim({c}, ' ') <> '' AND ({_seq(c)}) IS NULL)" for c in UNSIGNED_COLUMNS[table]])
        neg = [f"({_amount(c)}) < 0" for c in NON_NEGATIVE_COLUMNS[table]]
        rows = (f"(SELECT {reason} AS reason, ({' OR '.join(bad) or 'false'}) AS unconv, "
                f"({' OR '.join(neg)}) AS neg, copies FROM "
                f"(SELECT *, count(*) AS copies FROM {table} GROUP BY ALL))")
        parts.append(f"""
SELECT '{table}' AS table_name, issue, kept, sum(n)::BIGINT AS rows FROM (
    SELECT reason AS issue, reason IS NULL AS kept, copies AS n FROM {rows} WHERE reason IS NOT NULL
    UNION ALL SELECT 'unconvertible', reason IS NULL, copies FROM {rows} WHERE unconv
    UNION ALL SELECT 'negative', reason IS NULL, copies FROM {rows} WHERE neg
    UNION ALL SELECT 'exact_repeat', reason IS NULL, copies - 1 FROM {rows} WHERE copies > 1)
GROUP BY issue, kept""")
    return with_silver("\nUNION ALL\n".join(parts))


RAW_QUALITY_PROFILE_SQL = _quality_profile_sql()


def _validation_report_sql() -> str:
    from gastoflow.schemas import (
        AMOUNT_COLUMNS, DATE_COLUMNS, NON_NEGATIVE_COLUMNS, UNSIGNED_COLUMNS, raw_widths,
    )
    kept = {
        "raw_viagem": f"SELECT * FROM raw_viagem WHERE {_text('id_viagem')} IS NOT NULL "
                      f"AND {_text('nome_orgao_superior')} IS NOT NULL",
        "raw_pagamento": f"SELECT * FROM raw_pagamento WHERE {_text('tipo_pagamento')} IS NOT NULL "
                         f"AND {k('id_viagem')} IN (SELECT tk FROM trip_keys)",
        "raw_passagem": f"SELECT * FROM raw_passagem WHERE {k('id_viagem')} IN (SELECT tk FROM trip_keys)",
        "raw_trecho": f"SELECT * FROM raw_trecho WHERE {k('id_viagem')} IN (SELECT tk FROM trip_keys)",
    }
    silver = {"raw_viagem": "silver_viagem", "raw_pagamento": "silver_pagamento",
              "raw_passagem": "silver_passagem", "raw_trecho": "silver_trecho"}
    parts = []
    for table, rows in kept.items():
        name = silver[table]
        neg = " OR ".join(f"({_amount(c)}) < 0" for c in NON_NEGATIVE_COLUMNS[table])
        missing = ["id_viagem IS NULL"]
        if table == "raw_viagem":
            missing.append(f"{_text('nome_orgao_superior')} IS NULL")
        if table == "raw_pagamento":
            missing.append("trim(tipo_pagamento, ' ') IS NULL")
        wide = " OR ".join(f"length(rtrim({c}, ' ')) > {w}" for c, w in raw_widths(table).items())
        bad = " OR ".join(
            [f"(trim({c}, ' ') <> '' AND ({_amount(c)}) IS NULL)" for c in AMOUNT_COLUMNS[table]]
            + [f"(trim({c}, ' ') <> '' AND ({_date(c)}) IS NULL)" for c in DATE_COLUMNS[table]]
            + [f"(trim({c}, ' ') <> '' AND ({_seq(c)}) IS NULL)" for c in UNSIGNED_COLUMNS[table]]
        ) or "false"
        for rule, cond in (("non_negative", neg), ("not_null", " OR ".join(missing)),
                           ("max_length", wide), ("convertible", bad)):
            parts.append(f"SELECT '{name}' AS table_name, '{rule}' AS rule, "
                         f"count(*) FILTER (WHERE {cond}) AS violations FROM ({rows})")
    parts.append(f"""SELECT 'silver_viagem', 'primary_key', coalesce(sum(n), 0)::BIGINT FROM (
        SELECT count(*) AS n FROM silver_trips GROUP BY {k('id_viagem')} HAVING count(*) > 1)""")
    parts.append(f"""SELECT 'silver_trecho', 'unique_sequence', coalesce(sum(n), 0)::BIGINT FROM (
        SELECT count(*) AS n FROM silver_legs WHERE sequencia_trecho IS NOT NULL
        GROUP BY {k('id_viagem')}, sequencia_trecho HAVING count(*) > 1)""")
    for name, frame in (("silver_pagamento", "silver_payments"), ("silver_passagem", "silver_tickets"),
                        ("silver_trecho", "silver_legs")):
        parts.append(f"SELECT '{name}', 'foreign_key', count(*) FROM {frame} "
                     f"WHERE {k('id_viagem')} NOT IN (SELECT tk FROM trip_keys)")
    body = "\nUNION ALL\n".join(parts)
    return with_silver(f"SELECT table_name, rule, violations::BIGINT AS violations, "
                       f"violations = 0 AS passed FROM ({body})")


SILVER_VALIDATION_REPORT_SQL = _validation_report_sql()


# Queries whose complete result (every column) is fixed by the data.
REFERENCE_SQL: dict[str, str] = {
    "silver_trips": SILVER_TRIPS_SQL,
    "top_agencies_by_cost": TOP_AGENCIES_BY_COST_SQL,
    "top_destinations_by_avg_cost": TOP_DESTINATIONS_BY_AVG_COST_SQL,
    "longest_trip": LONGEST_TRIP_SQL,
    "longest_paid_trips": LONGEST_PAID_TRIPS_SQL,
    "gold_payments_by_agency": GOLD_PAYMENTS_BY_AGENCY_SQL,
    "top_paying_agencies": TOP_PAYING_AGENCIES_SQL,
    "avg_by_payment_type": AVG_BY_PAYMENT_TYPE_SQL,
    "legs_by_transport_mode": LEGS_BY_TRANSPORT_MODE_SQL,
    "top_destination_states": TOP_DESTINATION_STATES_SQL,
    "trip_status_summary": TRIP_STATUS_SUMMARY_SQL,
    "cost_by_job_title": COST_BY_JOB_TITLE_SQL,
    "top_travellers_by_cost": TOP_TRAVELLERS_BY_COST_SQL,
    "state_flow_matrix": STATE_FLOW_MATRIX_SQL,
    "urgent_trip_share": URGENT_TRIP_SHARE_SQL,
    "refund_rate_by_agency": REFUND_RATE_BY_AGENCY_SQL,
    "agency_duration_stats": AGENCY_DURATION_STATS_SQL,
    "unpaid_trips": UNPAID_TRIPS_SQL,
    "trip_leg_counts": TRIP_LEG_COUNTS_SQL,
    "ticket_route_fares": TICKET_ROUTE_FARES_SQL,
    "payments_by_paying_unit": PAYMENTS_BY_PAYING_UNIT_SQL,
    "duplicate_payment_lines": DUPLICATE_PAYMENT_LINES_SQL,
    "orphan_child_rows": ORPHAN_CHILD_ROWS_SQL,
    "trip_destinations_exploded": TRIP_DESTINATIONS_EXPLODED_SQL,
    "archive_delivery_log": ARCHIVE_DELIVERY_LOG_SQL,
    "agency_cost_reconciliation": AGENCY_COST_RECONCILIATION_SQL,
    "payer_agency_mismatch": PAYER_AGENCY_MISMATCH_SQL,
    "payment_type_by_agency": PAYMENT_TYPE_BY_AGENCY_SQL,
    "leg_per_diem_rate": LEG_PER_DIEM_RATE_SQL,
    "ticket_advance_days": TICKET_ADVANCE_DAYS_SQL,
    "legs_by_month_and_mode": LEGS_BY_MONTH_AND_MODE_SQL,
    "early_start_trips": EARLY_START_TRIPS_SQL,
    "agency_monthly_costs": AGENCY_MONTHLY_COSTS_SQL,
    "agency_cumulative_spend": AGENCY_CUMULATIVE_SPEND_SQL,
    "international_legs": INTERNATIONAL_LEGS_SQL,
    "agency_name_variants": AGENCY_NAME_VARIANTS_SQL,
    "daily_trips_in_progress": DAILY_TRIPS_IN_PROGRESS_SQL,
    "traveller_overlapping_trips": TRAVELLER_OVERLAPPING_TRIPS_SQL,
    "silver_dropped_rows": SILVER_DROPPED_ROWS_SQL,
    "destination_city_costs": DESTINATION_CITY_COSTS_SQL,
    "trip_cost_outliers": TRIP_COST_OUTLIERS_SQL,
    "leg_chain_breaks": LEG_CHAIN_BREAKS_SQL,
    "trip_key_violations": TRIP_KEY_VIOLATIONS_SQL,
    "leg_sequence_violations": LEG_SEQUENCE_VIOLATIONS_SQL,
    "negative_amount_violations": NEGATIVE_AMOUNT_VIOLATIONS_SQL,
    "raw_quality_profile": RAW_QUALITY_PROFILE_SQL,
    "silver_validation_report": SILVER_VALIDATION_REPORT_SQL,
}

# Silver builds whose surrogate id column is free: compared without it.
REFERENCE_SQL_WITHOUT_IDS: dict[str, tuple[str, str]] = {
    "silver_payments": (SILVER_PAYMENTS_NO_ID_SQL, "id_pagamento"),
    "silver_tickets": (SILVER_TICKETS_NO_ID_SQL, "id_passagem"),
    "silver_legs": (SILVER_LEGS_NO_ID_SQL, "id_trecho"),
}

"""Reference SQL (DuckDB dialect) for ``agency_reports``, over the Raw tables registered as views."""

from gastoflow.plans.reference_sql import SILVER_CTES, k

ROUTE_KEYS = ", ".join(f"lower(strip_accents(trim(coalesce({c}, ''), ' ')))" for c in (
    "pais_origem_ida", "uf_origem_ida", "pais_destino_ida", "uf_destino_ida"))
HAS_RETURN = "trim(concat(pais_origem_volta, uf_origem_volta, cidade_origem_volta, pais_destino_volta, uf_destino_volta, cidade_destino_volta), ' ') <> ''"
FARE = "try_cast(replace(replace(trim(valor_passagem, ' '), '.', ''), ',', '.') AS DECIMAL(10,2))"

AGENCY_FARE_SAVINGS_SQL = f"""
WITH {SILVER_CTES},
agencies AS (SELECT {k('nome_orgao_superior')} AS ak, min(nome_orgao_superior) AS orgao FROM silver_trips GROUP BY 1),
tickets AS (SELECT {k('id_viagem')} AS tk, [{ROUTE_KEYS}, ({HAS_RETURN})::VARCHAR] AS route, ({FARE} * 200)::BIGINT AS fare FROM raw_passagem),
joined AS (SELECT route, fare, orgao FROM tickets JOIN silver_trips t ON tk = {k('t.id_viagem')}
           JOIN agencies ON ak = {k('t.nome_orgao_superior')} WHERE fare IS NOT NULL),
usual AS (SELECT route, median(fare)::BIGINT AS usual FROM joined GROUP BY route)
SELECT orgao, count(*) AS qtd_passagens, (sum(fare) / 200)::DECIMAL(20,2) AS total_tarifa,
       count(*) FILTER (fare > usual) AS qtd_acima,
       ((sum(greatest(fare - usual, 0)) + 1) // 2 / 100)::DECIMAL(20,2) AS economia
FROM joined JOIN usual USING (route) GROUP BY orgao
"""

AGENCY_TRAVEL_PROFILE_SQL = f"""
WITH {SILVER_CTES},
trips AS (SELECT *, {k('id_viagem')} AS tk, min(nome_orgao_superior) OVER (PARTITION BY {k('nome_orgao_superior')}) AS orgao,
                 min(nome_viajante) OVER (PARTITION BY {k('nome_viajante')}) AS person FROM silver_trips),
people AS (SELECT orgao, person, sum(valor_total) AS v FROM trips WHERE person IS NOT NULL GROUP BY ALL),
stops AS (SELECT tk, orgao, trim(unnest(string_split(destinos, ',')), ' ') AS d FROM trips),
shown AS (SELECT tk, orgao, min(d) OVER (PARTITION BY {k('d')}) AS d FROM stops WHERE d <> ''),
places AS (SELECT orgao, d, count(DISTINCT tk) AS v FROM shown GROUP BY ALL),
used AS (SELECT {k('id_viagem')} AS tk, min(meio_transporte) OVER (PARTITION BY {k('meio_transporte')}) AS m
         FROM silver_legs WHERE meio_transporte IS NOT NULL),
modes AS (SELECT orgao, m, count(*) AS v FROM used JOIN trips USING (tk) GROUP BY ALL),
first_people AS (SELECT * FROM people QUALIFY row_number() OVER (PARTITION BY orgao ORDER BY v DESC, person) = 1),
first_places AS (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY orgao ORDER BY v DESC, d) = 1),
first_modes AS (SELECT * FROM modes QUALIFY row_number() OVER (PARTITION BY orgao ORDER BY v DESC, m) = 1)
SELECT t.orgao, t.n AS qtd_viagens, t.c AS custo_total, a.person AS viajante, a.v::DECIMAL(22,2) AS custo_viajante,
       b.d AS destino, b.v AS viagens_destino, c.m AS meio, c.v AS trechos_meio
FROM (SELECT orgao, count(*) AS n, sum(valor_total)::DECIMAL(22,2) AS c FROM trips GROUP BY orgao) t
LEFT JOIN first_people a USING (orgao) LEFT JOIN first_places b USING (orgao) LEFT JOIN first_modes c USING (orgao)
"""

TRAVELLER_REGISTRY_SQL = f"""
WITH {SILVER_CTES},
ids AS (SELECT id_viagem, nullif(trim(cpf_viajante, ' '), '') AS cpf FROM raw_viagem
        WHERE trim(id_viagem, ' ') <> '' AND trim(nome_orgao_superior, ' ') <> ''),
trips AS (SELECT t.*, cpf, min(nome_viajante) OVER (PARTITION BY {k('nome_viajante')}) AS person
          FROM silver_trips t JOIN ids USING (id_viagem) WHERE nome_viajante IS NOT NULL),
people AS (SELECT person, cpf, count(*) AS n, sum(valor_total)::DECIMAL(22,2) AS cost,
                  count(DISTINCT {k('nome_orgao_superior')}) AS agencies, min(data_inicio) AS a, max(data_inicio) AS b,
                  first(cargo ORDER BY data_inicio DESC NULLS LAST, id_viagem DESC) AS job FROM trips GROUP BY person, cpf)
SELECT person AS nome_viajante, cpf AS cpf_viajante, count(*) OVER (PARTITION BY person) - 1 AS homonimos, n AS qtd_viagens,
       cost AS custo_total, agencies AS qtd_orgaos, a AS primeira_viagem, b AS ultima_viagem, job AS cargo FROM people
"""

AGENCY_REPORTS_SQL = {
    "agency_fare_savings": AGENCY_FARE_SAVINGS_SQL,
    "agency_travel_profile": AGENCY_TRAVEL_PROFILE_SQL,
    "traveller_registry": TRAVELLER_REGISTRY_SQL,
}

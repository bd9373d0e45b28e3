SELECT trade_date,
    row_number() OVER (PARTITION BY trade_date ORDER BY sum(abs(net)) DESC, rsymbol)::INT
        AS crowding_rank,
    rsymbol, sum(abs(net)) AS gross_exposure, sum(net) AS net_exposure,
    count(*) FILTER (net > 0) AS long_simulations, count(*) FILTER (net < 0) AS short_simulations
FROM (
    SELECT simulation, trade_date, rsymbol, sum(mark * quantity) AS net
    FROM clean WHERE rsymbol IS NOT NULL GROUP BY ALL
)
GROUP BY trade_date, rsymbol HAVING gross_exposure > 0 QUALIFY crowding_rank <= 20

-- uses: rank_movement
SELECT league_id, week, if(movement > 0, 'up', 'down') AS direction,
       (rank() OVER (PARTITION BY league_id, week, movement > 0 ORDER BY abs(movement) DESC))::INT AS place,
       team, pay_type, rank, movement
FROM rank_movement
WHERE movement <> 0
QUALIFY place <= 3

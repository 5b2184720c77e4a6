SELECT kept.*, count(*) AS differing_lines,
    bool_or(kept.type_msg <> 'ERROR' AND line.type_msg = 'ERROR') AS hides_failure
FROM bronze_readings AS kept JOIN $log_parse AS line USING (id)
WHERE line.type_msg IN ('ERROR', 'WARNING')
  AND (line.type_msg <> kept.type_msg
       OR line.temperature <> kept.temperature
       OR line.vibration <> kept.vibration)
GROUP BY ALL

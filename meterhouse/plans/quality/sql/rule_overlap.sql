SELECT if(valid, 'none', array_to_string([n FOR n IN range(1, 9) IF NOT passes[n]], ',')) AS failed_rules,
       count(*) AS row_count
FROM raw
GROUP BY ALL

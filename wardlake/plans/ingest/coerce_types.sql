SELECT src_row, idpaciente AS patient_id,
       try_cast(regexp_extract(edad, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS age,
       genero AS gender,
       CASE WHEN age IS NOT NULL THEN 'ok'
            WHEN coalesce(trim(edad, ' '), '') = '' THEN 'blank'
            ELSE 'invalid' END AS outcome
FROM patient_sheet

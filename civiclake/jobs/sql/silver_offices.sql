-- uses: office_text
SELECT
    office_id,
    office_name,
    regexp_replace(lower(categoria_principal), '^desconocida$', 'otra') AS categoria_principal,
    nullif(regexp_extract(regexp_replace(telefono_contacto, '\D', '', 'g'), '\d{7,}'), '')
        AS telefono_contacto,
    CASE
        WHEN regexp_full_match(email_contacto, '[^@]+@[^@]+\.[^@]+')
            AND NOT regexp_matches(email_contacto, '[\t-\r\x85\pZ]')
        THEN email_contacto
    END AS email_contacto
FROM office_text
WHERE row_id IN (SELECT min(row_id) FROM office_text GROUP BY office_id)

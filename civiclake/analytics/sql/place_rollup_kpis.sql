-- uses: normalized_requests
WITH grouped_requests AS (
    SELECT
        *,
        72 AS sla_hours,
        unnest([
            {place_level: 'district', department: department, province: province, district: district},
            {place_level: 'province', department: department, province: province, district: ''},
            {place_level: 'department', department: department, province: '', district: ''},
            {place_level: 'country', department: '', province: '', district: ''}
        ]) AS grain
    FROM normalized_requests
)
SELECT grain.*, * EXCLUDE grain FROM {{service_measures}}

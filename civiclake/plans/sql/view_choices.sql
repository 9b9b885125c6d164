-- Every saved view with every row of candidate_rows, and which of its filters the row passes.
WITH judged AS (
    SELECT
        view_id,
        c.*,
        {
            lifetime: show_lifetime IS TRUE,
            year: show_lifetime OR (len(years) > 0) IS NOT TRUE OR c.year IN years,
            month: show_lifetime OR (len(months) > 0) IS NOT TRUE OR c.month IN months,
            category: (len(categories) > 0) IS NOT TRUE OR category IN categories,
            channel: (len(channels) > 0) IS NOT TRUE OR channel IN channels,
            status: (len(statuses) > 0) IS NOT TRUE OR status IN statuses,
            place: ((len(office_ids) > 0) IS NOT TRUE OR office_id IN office_ids)
                AND ((len(departments) > 0) IS NOT TRUE OR department IN departments)
                AND ((len(provinces) > 0) IS NOT TRUE OR province IN provinces)
                AND ((len(districts) > 0) IS NOT TRUE OR district IN districts)
        } AS wants
    FROM dashboard_views, candidate_rows AS c
)
SELECT
    *,
    wants.year AND wants.month AND wants.category AND wants.channel AND wants.status AND wants.place
        AS passes
FROM judged

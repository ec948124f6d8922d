-- uses: response_results, winning_responses
with calendar as (
    select product_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), interval 1 day))::date as snapshot_date
    from winning_responses
    group by product_id
), states as (
    select product_id, snapshot_date,
           case when status = 200 and len(results) > 0 then 'offered'
                when status = 404 or status = 200 and len(results) = 0 then 'no_sellers'
                else 'no_data' end as state
    from calendar
    left join (from response_results semi join winning_responses using (id)) using (product_id, snapshot_date)
)
select product_id, rank() over (partition by product_id order by min(snapshot_date)) as spell_n, state,
       min(snapshot_date) as from_date, max(snapshot_date) as to_date, count(*)::int as spell_days
from (
    select *, snapshot_date - rank() over (partition by product_id, state order by snapshot_date)::int as stretch
    from states
)
group by product_id, state, stretch

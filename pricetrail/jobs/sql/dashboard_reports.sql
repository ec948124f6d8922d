-- uses: overview, movers_table, products_with_history, product_history, product_listings, changes_summary
-- uses: price_index, daily_grid, market_mix, sellers_by_state, recent_runs, run_health
-- uses: fct_price_changes, fct_product_daily, dim_product
with chosen as (
    select *, (select max(snapshot_date) from fct_product_daily) - change_date as age
    from fct_price_changes join dim_product using (product_id)
    where search <> 'favoritos'
), totals(report, row_count, total) as (
    select 'overview', count(*), sum(sellers)::decimal(38, 2) from overview
    union all select 'movers_table', count(*), sum(change_pct) from movers_table
    union all select 'products_with_history', count(*), null from products_with_history
    union all select 'product_history', count(*), sum(sellers)::bigint from product_history
    union all select 'product_listings', count(*), sum(price) from product_listings
    union all select 'recent_price_changes', count(*), sum(change_amount) from chosen where age <= 14
    union all select 'changes_per_day', count(distinct (change_date, change_pct < 0)), nullif(count(*), 0)
              from chosen where age <= 14
    union all select 'changes_kpis', 4, count(*) from chosen, unnest([7, 14, 30, 90]) periods(period)
              where age <= period and change_pct > 0
    union all select 'changes_summary', count(*), sum(drops)::bigint from changes_summary
    union all select 'price_index', count(*), sum(levels.price_index) from price_index levels
    union all select 'daily_grid', count(*), sum(min_price) from daily_grid
    union all select 'market_mix', count(*), sum(listings)::bigint from market_mix
    union all select 'sellers_by_state', count(*), sum(sellers)::bigint from sellers_by_state
    union all select 'recent_runs', count(*), sum(listings)::bigint from recent_runs
    union all select 'run_health', count(*), sum(finished)::bigint from run_health
)
select report, row_count, total::decimal(38, 2) as total from totals
